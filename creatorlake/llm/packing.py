"""Documents as token sequences of one length, by online sum-of-squares packing.

Documents are cut into full windows and a rest. Each rest goes into the partly filled window, or
a new one, that leaves the smallest sum of squares of the numbers of windows per fill level:
so many levels stay in use, and most rests soon find a window that they fill up. A task packs
the documents that it reads. At its end, the windows that are still open are filled from the
emptiest of them, cutting pieces where needed, and what is left is laid out in sequences whose
lengths are powers of two, which need no padding.

Null and empty texts are the end token alone. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creatorlake.llm.columns import keep_batches_small
from creatorlake.llm.words import WHITE_SPACE, Words, pieces, text_column
from creatorlake.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

# Kinds of bytes: ASCII letters, other ASCII, the first byte of Latin letters in two bytes, the
# first byte of anything else.
_LETTER, _SIGN, _LATIN, _OTHER = 1, 2, 3, 4
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[:128] = _SIGN
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER
_KINDS[0xC3] = _LATIN
_KINDS[ord("'")] = _OTHER


class WordTokens:
    """Token ids of texts by a tokenizer that drops white space and lower-cases.

    Such a tokenizer never joins letters and signs, so that parts of words can be tokenized once
    and remembered. Words with an apostrophe or with characters whose kind isn't known here stay
    whole. At most ``limit`` parts are remembered. Texts that spell out one of the tokenizer's
    special tokens are given to it whole.
    """

    def __init__(self, definition: str, limit: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token["content"] for token in json.loads(definition)["added_tokens"]]
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin and end."""
        ids, ends = self._encode_parts(texts)
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if whole.any():
            found = [ids[a:b] for a, b in zip(ends, ends[1:])]
            for k in np.flatnonzero(whole):
                found[k] = np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, ends = np.concatenate(found), np.cumsum([0, *map(len, found)])
        return ids, ends

    def _encode_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, WHITE_SPACE, fold_case=True)
        words.split(self._kinds(words))
        place, distinct = pd.factorize(words.hashes())
        sample = np.zeros(len(distinct), np.int64)
        sample[place] = np.arange(len(place))
        self._learn(words, distinct, sample)
        at = np.searchsorted(self.keys, distinct)
        start, size = self.at[at][place], self.size[at][place]
        ends = np.concatenate([[0], np.cumsum(size)])
        taken = np.repeat(start - ends[:-1], size) + np.arange(ends[-1])
        return self.ids[taken], ends[words.first]

    @staticmethod
    def _kinds(words: Words) -> np.ndarray:
        data, kinds = words.data, _KINDS[words.data]
        second = np.flatnonzero(kinds[:-1] == _LATIN) + 1
        letter = (data[second] != 0x97) & (data[second] != 0xB7)
        kinds[second] = np.where(letter, _LETTER, _OTHER)
        kinds[second - 1] = kinds[second]
        unsure = np.zeros(len(data) + 1, np.int32)
        np.cumsum(kinds >= _LATIN, out=unsure[1:])
        whole = unsure[words.end] > unsure[words.start]
        edges = np.zeros(len(data) + 1, np.int8)
        edges[words.start[whole]] += 1
        edges[words.end[whole]] -= 1
        kinds[np.cumsum(edges[:-1], dtype=np.int8) > 0] = _OTHER
        return kinds

    def _learn(self, words: Words, distinct: np.ndarray, sample: np.ndarray) -> None:
        if len(self.keys) + len(distinct) > self.limit:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if not new.any():
            return
        order = np.flatnonzero(new)[np.argsort(distinct[new])]
        data, distinct, sample, at = words.data.tobytes(), distinct[order], sample[order], at[order]
        found, size = [], []
        for k in range(0, len(sample), 1_000):
            parts = [data[words.start[i] : words.end[i]].decode() for i in sample[k : k + 1_000]]
            # One call for many parts, each tokenized by itself; it tells which part a token is from.
            ids = self.tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
            size.append(np.bincount(np.array(ids.word_ids, np.int64), minlength=len(parts)))
            found.append(np.array(ids.ids, np.uint32))
        size = np.concatenate(size)
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, *found])
        self.keys, self.at, self.size = (np.insert(a, at, b) for a, b in ((self.keys, distinct), (self.at, start), (self.size, size)))


class Packer:
    """Windows of ``window`` tokens; pieces are ``(row, start, length)``."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list[tuple[int, int, int]]]] = [[] for _ in range(window)]

    def add(self, piece: tuple[int, int, int]) -> list[tuple[int, int, int]] | None:
        """Place a piece; return its window if that is now full."""
        length, window = piece[2], self.window
        if length == window:
            return [piece]
        # Moving a window from level h to h + length changes the sum of squares by
        # 2 * (counts[h + length] - counts[h] + 1); a full window counts no more.
        change = 2 * (self.counts[length:window] - self.counts[: window - length] + 1)
        change = np.append(change, 1 - 2 * self.counts[window - length])
        change[0] = 2 * self.counts[length] + 1
        usable = self.counts[: window - length + 1] > 0
        usable[0] = True
        level = int(np.where(usable, change, np.iinfo(np.int64).max).argmin())
        held = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        held.append(piece)
        if level + length == window:
            return held
        self.open[level + length].append(held)
        self.counts[level + length] += 1
        return None

    def finish(self) -> Iterator[list[tuple[int, int, int]]]:
        """Close the open windows: full ones, and at last powers of two."""
        held = [(level, pieces) for level in range(self.window - 1, 0, -1) for pieces in self.open[level]]
        total = sum(level for level, _ in held)
        loose = [piece for _, pieces in held[total // self.window :] for piece in pieces]
        targets = [(self.window - level, pieces) for level, pieces in held[: total // self.window]]
        rest = total % self.window
        targets += [(1 << bit, []) for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
        for room, pieces in targets:
            while room:
                row, start, length = loose.pop()
                part = min(room, length)
                pieces.append((row, start, part))
                room -= part
                if part < length:
                    loose.append((row, start + part, length - part))
            yield pieces


_loaded: dict[int, WordTokens] = {}


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 4096) -> DataFrame:
    """Every piece of every document, and its place in a sequence of at most ``window`` tokens.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    keep_batches_small(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    key = zlib.crc32(definition.encode())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers serve many tasks: what one has learnt about words helps the next.
        if key not in _loaded:
            # A task has one core; more threads would only take memory.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _loaded[key] = WordTokens(shared.value)
        packer, sequence = Packer(window), TaskContext.get().partitionId() << 32
        known: dict[int, tuple[int | None, np.ndarray]] = {}
        row, out = 0, []

        def place(full: list[tuple[int, int, int]]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, length in full:
                doc_id, ids, skipped, tokens = known[doc]
                part = ids[start - skipped : start - skipped + length]
                out.append((doc_id, start, length, zlib.crc32(part), tokens, sequence, offset))
                offset += length
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 7
            out.clear()
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=[f.split()[0] for f in PIECES.split(", ")])

        for batch in batches:
            texts, doc_ids = text_column(batch), batch.column(0).to_pylist()
            for at, to in pieces(texts):
                ids, ends = _loaded[key].encode(texts.slice(at, to - at))
                for k in range(to - at):
                    own = np.append(ids[ends[k] : ends[k + 1]], np.uint32(END_ID)).astype("<u4")
                    rest = len(own) // window * window
                    known[row] = doc_ids[at + k], own, 0, len(own)
                    for start in range(0, rest, window):
                        place([(row, start, window)])
                    if rest < len(own):
                        # Only the rest has to wait for a window.
                        known[row] = doc_ids[at + k], own[rest:].copy(), rest, len(own)
                        full = packer.add((row, rest, len(own) - rest))
                        if full:
                            place(full)
                            for doc in {doc for doc, _, _ in full}:
                                del known[doc]
                    else:
                        del known[row]
                    row += 1
                yield flush()
        for full in packer.finish():
            place(full)
        yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(table_path(sf_dir, "documents")), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
