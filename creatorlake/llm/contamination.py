"""Passages of benchmark items in a corpus, found with an FM-index of each shard of texts.

Texts are lower-cased in A to Z; words are runs of digits, letters and characters beyond ASCII.
Any ``n`` consecutive words of an item are a phrase, and so are all words of a shorter item.
Every phrase is searched backwards, word by word, through the ranks of a wavelet matrix; its
places follow from suffix positions that are kept for every few words.

A word that no phrase has can't be part of an occurrence. Such words cut the texts, and only
stretches that could hold the shortest phrase are indexed, so that the index stays small.

Null texts and texts without words have no occurrences, and such items no phrases. Rows and
columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.columns import restore, set_aside, with_text_columns
from creatorlake.llm.words import NOT_ALPHANUMERIC, Words
from creatorlake.sources.tables import table_path

FOUND = ("n_words", "spans", "items")
SPANS = "array<struct<first: int, end: int>>"


class FMIndex:
    """Finds where sequences of symbols occur in ``text``; symbols are integers from 1."""

    def __init__(self, text: np.ndarray, keep_every: int = 8):
        text = np.append(text, 0).astype(np.int64)
        suffixes = _suffix_array(text)
        self.last = text[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.bits = max(1, int(text.max()).bit_length())
        self.ones, self.zeros = [], []
        level = self.last
        for bit in range(self.bits - 1, -1, -1):
            one = (level >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(one)]))
            self.zeros.append(len(one) - int(one.sum()))
            level = np.concatenate([level[~one], level[one]])
        self.kept = np.where(suffixes % keep_every == 0, suffixes, -1)

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``end`` last symbols."""
        start = np.zeros_like(ends)
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            one = (symbols >> (self.bits - 1 - k) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            ends = np.where(one, zeros + ones[ends], ends - ones[ends])
        return ends - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of phrases of one length: which phrase, and where it starts."""
        live = np.flatnonzero((phrases < len(self.before) - 1).all(axis=1))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.last))
        for k in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[live, k]
            low, high = (self.before[symbols] + self.rank(symbols, x) for x in (low, high))
            found = low < high
            live, low, high = live[found], low[found], high[found]
        width = high - low
        which = np.repeat(live, width)
        rows = np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())
        return which, self._places(rows)

    def _places(self, rows: np.ndarray) -> np.ndarray:
        places, steps = self.kept[rows], np.zeros(len(rows), np.int64)
        lost = np.flatnonzero(places < 0)
        while len(lost):
            symbols = self.last[rows[lost]]
            rows[lost] = self.before[symbols] + self.rank(symbols, rows[lost])
            steps[lost] += 1
            places[lost] = self.kept[rows[lost]]
            lost = lost[places[lost] < 0]
        return places + steps


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes, by doubling the length that they are sorted by."""
    rank, length, n = text, 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - length, 0)] = rank[length:] + 1
        key = rank * (int(after.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == n - 1:
            return order
        length *= 2


class Phrases:
    """The phrases of some benchmark items, as symbols for their words."""

    def __init__(self, ids: list[str | None], texts: list[str | None], n: int):
        words = Words(pa.array([t or "" for t in texts], pa.large_string()), NOT_ALPHANUMERIC, fold_case=True)
        self.words, symbols = np.unique(words.hashes(), return_inverse=True)
        by_length: dict[int, dict[tuple, set]] = {}
        for item, at, end in zip(ids, words.first[:-1], words.first[1:]):
            size = min(n, int(end - at))
            for k in range(at, end - size + 1 if size else at):
                by_length.setdefault(size, {}).setdefault(tuple(symbols[k : k + size] + 1), set()).add(item)
        self.groups = [(size, np.array(list(x), np.int64), [sorted(filter(None, i)) for i in x.values()]) for size, x in by_length.items()]
        self.shortest = min(by_length, default=0)

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, list[str]]]:
        """``(text, first word, end, items)`` of each occurrence; words are counted in their text."""
        hashes, rows = words.hashes(), words.rows()
        if not self.groups or not len(hashes):
            return
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[place] == hashes
        start = known.copy()
        start[1:] &= ~known[:-1] | (rows[1:] != rows[:-1])
        stretch = np.cumsum(start) - 1
        long = known & (np.bincount(stretch[known], minlength=start.sum() + 1)[stretch] >= self.shortest)
        at = np.flatnonzero(long)
        if not len(at):
            return
        # A symbol that no phrase has stands between stretches.
        gap = np.flatnonzero(np.diff(stretch[at])) + 1
        index = FMIndex(np.insert(place[at] + 1, gap, len(self.words) + 1))
        origin = np.insert(at, gap, -1)
        for size, phrases, items in self.groups:
            for which, where in zip(*index.search(phrases)):
                row = int(rows[origin[where]])
                first = int(origin[where] - words.first[row])
                yield row, first, first + size, items[which]


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[list, list]]:
    """Items in blocks of about ``limit`` characters, each small enough to send to all tasks."""
    ids, texts, size = [], [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(item[0])
        texts.append(item[1])
        size += len(item[1] or "") + 8
        if size >= limit:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10, block_chars: int = 8_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (merged ranges of words) and ``items`` found.

    ``benchmark`` has item_id and text. It is searched in blocks, one after another.
    """
    found = docs
    for number, block in enumerate(_blocks(benchmark, block_chars)):
        shared = docs.sparkSession.sparkContext.broadcast(Phrases(*block, n))

        def search(texts: pa.Array, rows: pa.RecordBatch, shared=shared, number=number) -> dict[str, object]:
            words = Words(texts, NOT_ALPHANUMERIC, fold_case=True)
            spans: list = rows["spans"].to_pylist() if number else [[] for _ in range(len(texts))]
            items = [set(x) for x in rows["items"].to_pylist()] if number else [set() for _ in spans]
            touched = set()
            for row, first, end, names in shared.value.occurrences(words):
                spans[row].append({"first": first, "end": end})
                items[row].update(names)
                touched.add(row)
            for row in touched:
                spans[row] = _merged(spans[row])
            return {
                "n_words": np.diff(words.first),
                "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }

        found = with_text_columns(found, f"n_words long, spans {SPANS}, items array<string>", search)
    return found


def _merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["first"]):
        if out and span["first"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def cut_spans(found: DataFrame) -> DataFrame:
    """``text`` without the words in ``spans`` and what stands between them."""

    def cut(texts: pa.Array, rows: pa.RecordBatch) -> dict[str, object]:
        out = rows["text"].to_pylist()
        for row in np.flatnonzero(np.diff(rows["spans"].offsets.to_numpy())):
            words, data, at, parts = Words(texts.slice(row, 1), NOT_ALPHANUMERIC, fold_case=True), out[row].encode(), 0, []
            for span in rows["spans"][int(row)].as_py():
                parts.append(data[at : words.start[span["first"]]])
                at = words.end[span["end"] - 1]
            out[row] = b"".join([*parts, data[at:]]).decode()
        return {"text": pa.array(out, pa.string())}

    return with_text_columns(found, "text string", cut)


def remove_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; ``n_chars`` follows."""
    clean = cut_spans(find_contamination(set_aside(docs, FOUND), benchmark, n))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return restore(clean, docs, FOUND)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and of which items."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        F.col("doc_id").cast("long"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
