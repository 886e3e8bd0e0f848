"""Passages that earlier documents hold already, found with Aho-Corasick automata.

A word is removed if it lies in a run of ``n`` words that also occurs in a document with a
smaller id; the first document keeps it. Runs are judged on the texts as they come.

Texts are dealt into blocks of bounded size. From every run of ``n`` words, its phrase of four
words with the smallest hash is noted, so that equal runs note equal phrases. Phrases noted in
more than one document are sent back to the blocks that have them. Each block compiles its own
automaton from them and streams its texts through it; only runs around an occurrence are then
compared between documents, by 64-bit hashes. However common a passage, a block reports it once.

Null texts have no words. Documents without an id are left whole and don't count for others.
Repeated rows have the same id and don't remove each other.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorlake.llm.words import WHITE_SPACE, Words, phrase_hashes, pieces, text_column
from creatorlake.sources.tables import table_path

PHRASE = 4
LETTERS = 4
BLOCK_BYTES = 12_000_000
NO_ID = np.iinfo(np.int64).min


class Block:
    """Word hashes of a block's texts, with the text and id of each word."""

    def __init__(self, table: pa.Table):
        self.texts = pa.chunked_array([text_column(b) for b in table.to_batches()], pa.large_string()).combine_chunks()
        self.ids = table["doc_id"].fill_null(int(NO_ID)).to_numpy()
        hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for at, to in pieces(self.texts):
            words = Words(self.texts.slice(at, to - at), WHITE_SPACE, fold_case=False)
            hashes.append(words.hashes())
            sizes.append(np.diff(words.first))
        self.words = np.concatenate(hashes)
        self.first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        self.rows = np.repeat(np.arange(len(self.ids)), np.diff(self.first))

    def inside(self, n: int) -> np.ndarray:
        """Whether ``n`` words from each one on are in one text with an id."""
        end = len(self.words) - n + 1
        if end <= 0:
            return np.zeros(0, bool)
        return (self.rows[:end] == self.rows[n - 1 :]) & (self.ids[self.rows[:end]] != NO_ID)

    def phrases(self) -> np.ndarray:
        """Phrases as 16 bits of each word, by first word."""
        short = self.words & np.uint64(0xFFFF)
        end = max(len(short) - PHRASE + 1, 0)
        out = np.zeros(end, np.uint64)
        for k in range(PHRASE):
            out = out << np.uint64(16) | short[k : k + end]
        return out

    def report(self, keys: np.ndarray, at: np.ndarray, name: str, block: int) -> pa.Table:
        """Each distinct key with the smallest id of the texts that have it, and how far ids range."""
        ids = self.ids[self.rows[at]]
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        last = np.append(start[1:], len(keys))[: len(start)] - 1
        return pa.table({
            name: keys[start].view(np.int64), "block": np.full(len(start), block, np.int64), "low": ids[start], "range": ids[last] - ids[start]
        })


def _noted(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``n`` words, and of the phrase with the smallest hash in each."""
    hashes = phrase_hashes(block.words, PHRASE)
    runs = np.flatnonzero(block.inside(n))
    if not len(runs):
        return runs, runs
    width = n - PHRASE + 1
    end = len(hashes) - width + 1
    least, place = hashes[:end].copy(), np.zeros(end, np.int64)
    for k in range(1, width):
        other = hashes[k : k + end]
        less = other < least
        least[less] = other[less]
        place[less] = k
    return runs, runs + place[runs]


def _spelled(short: np.ndarray) -> str:
    """16 bits of each word as four letters; the first is from an alphabet of its own.

    An automaton looks for the next letter among all that may follow, so alphabets are small.
    """
    letters = (short[:, None] >> np.array([12, 8, 4, 0], np.uint64) & np.uint64(15)).astype(np.uint8) + np.uint8(65)
    letters[:, 0] += 32
    return letters.tobytes().decode("ascii")


def _near_occurrences(block: Block, phrases: np.ndarray, n: int) -> np.ndarray:
    """Runs of ``n`` words whose noted phrase is one of ``phrases``, located by an automaton."""
    runs, noted = _noted(block, n)
    if not len(phrases) or not len(runs):
        return np.zeros(0, np.int64)
    parts = phrases.view(np.uint64)[:, None] >> np.arange(16 * (PHRASE - 1), -1, -16).astype(np.uint64) & np.uint64(0xFFFF)
    patterns, length = _spelled(parts.ravel()), PHRASE * LETTERS
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for k in range(0, len(patterns), length):
        automaton.add_word(patterns[k : k + length], 1)
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(_spelled(block.words & np.uint64(0xFFFF)))), np.int64) // LETTERS
    found = np.zeros(len(block.words), bool)
    found[ends - PHRASE + 1] = True
    return runs[found[noted]]


def _shared(reports: DataFrame, key: str) -> DataFrame:
    """What more than one document has, for each block that has it, with the smallest id."""
    everywhere = Window.partitionBy(key)
    return reports.select(
        key, "block", (F.col("low") + F.col("range")).alias("high"), F.min("low").over(everywhere).alias("least"),
        F.max(F.col("low") + F.col("range")).over(everywhere).alias("most"),
    ).where("least < most")


def remove_repeats(docs: DataFrame, n: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: the words kept, joined by one space."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = F.lit(max(1, -(-size // BLOCK_BYTES)))
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), blocks).alias("block"), F.col("doc_id").cast("long"), "text"
    ).groupBy("block")

    def note(key: tuple, table: pa.Table) -> pa.Table:
        block = Block(table)
        at = np.unique(_noted(block, n)[1])
        return block.report(block.phrases()[at], at, "phrase", key[0].as_py())

    def locate(key: tuple, table: pa.Table, phrases: pa.Table) -> pa.Table:
        block = Block(table)
        at = _near_occurrences(block, phrases["phrase"].to_numpy(), n)
        return block.report(phrase_hashes(block.words, n)[at], at, "run", key[0].as_py())

    def remove(key: tuple, table: pa.Table, runs: pa.Table) -> pa.Table:
        block = Block(table)
        hashes, inside = phrase_hashes(block.words, n), block.inside(n)
        order = np.argsort(known := runs["run"].to_numpy().view(np.uint64))
        known, least = known[order], runs["least"].to_numpy()[order]
        gone = np.zeros(len(block.words) + 1, np.int32)
        if len(known) and len(hashes):
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            at = np.flatnonzero(inside & (known[place] == hashes) & (least[place] < block.ids[block.rows[: len(hashes)]]))
            gone[at] += 1
            gone[at + n] -= 1
        kept = np.cumsum(gone[:-1]) == 0
        removed = np.concatenate([[0], np.cumsum(~kept)])[block.first]
        out = []
        for k, text in enumerate(block.texts):
            words = text.as_py().encode().split()
            if removed[k + 1] > removed[k]:
                words = [words[i] for i in np.flatnonzero(kept[block.first[k] : block.first[k + 1]])]
            out.append(b" ".join(words))
        return pa.table({
            "doc_id": table["doc_id"], "n_words": np.diff(block.first), "n_removed": np.diff(removed),
            "text": pa.array(out, pa.binary()).cast(pa.string()),
        })

    noted = texts.applyInArrow(note, "phrase long, block long, low long, range long")
    phrases = _shared(noted, "phrase").select("block", "phrase").groupBy("block")
    located = texts.cogroup(phrases).applyInArrow(locate, "run long, block long, low long, range long")
    runs = _shared(located, "run").where("least < high").select("block", "run", "least").groupBy("block")
    return texts.cogroup(runs).applyInArrow(remove, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a checksum of the rest."""
    kept = remove_repeats(spark.read.parquet(table_path(sf_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
