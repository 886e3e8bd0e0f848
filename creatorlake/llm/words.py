"""Words of a text column, found and hashed in numpy for a whole Arrow batch at once.

A word is a maximal run of bytes that are not separators. Separators are ASCII characters
only, so working on UTF-8 bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# All of ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))

# Texts are worked through in pieces of about so many bytes, which bounds a task's memory;
# a longer text is a piece of its own.
PIECE_BYTES = 1_000_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SHORT = 24
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them serve as a hash."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The texts of a batch with nulls made empty."""
    column = batch.column(batch.schema.get_field_index(name))
    return pc.fill_null(column.cast(pa.large_string()), "")


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of at most ``limit`` bytes each, or one row."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
        yield at, min(to, len(texts))
        at = to


class Words:
    """Words of some texts: ``first[i]:first[i + 1]`` are those of text ``i``.

    ``start`` and ``end`` are byte positions in ``data``, the texts' UTF-8 one after another.
    """

    def __init__(self, texts: pa.Array, separators: bytes, fold_case: bool):
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        self.data = (np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8))[ends[0] : ends[-1]]
        if fold_case:
            self.data = _FOLD[self.data]
        self.bounds = ends - ends[0]
        word = np.ones(256, bool)
        word[list(separators)] = False
        inside = word[self.data]
        size = len(self.data)
        edge = np.zeros(size + 1, bool)
        edge[self.bounds] = True
        before = np.zeros(size, bool)
        before[1:] = inside[:-1]
        self.start = np.flatnonzero(inside & (~before | edge[:size]))
        after = np.zeros(size, bool)
        after[:-1] = inside[1:]
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, self.bounds)

    def split(self, kinds: np.ndarray) -> None:
        """Cut words where the kind of their bytes changes; ``kinds`` has one number a byte."""
        cut = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        if not len(self) or not len(cut):
            return
        word = np.searchsorted(self.start, cut, side="right") - 1
        inner = cut[(word >= 0) & (cut > self.start[word]) & (cut < self.end[word])]
        self.start = np.sort(np.concatenate([self.start, inner]))
        self.end = np.sort(np.concatenate([self.end, inner]))
        self.first = np.searchsorted(self.start, self.bounds)

    def __len__(self) -> int:
        return len(self.start)

    def rows(self) -> np.ndarray:
        """For each word, the text that it is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, prefixes: tuple[int, ...] = ()) -> np.ndarray:
        """A 64-bit hash of each word's bytes.

        With ``prefixes``, one row more for each length: hashes of the words' first so many
        bytes, where a word that is no longer than that has 0.
        """
        out = np.zeros(len(self), np.uint64)
        heads = np.zeros((len(prefixes), len(self)), np.uint64)
        length = self.end - self.start
        live = np.arange(len(self))
        for k in range(int(length.max()) if len(self) else 0):
            if k == _SHORT:  # few words are longer: each is finished at once
                break
            if k:
                live = live[length[live] > k]
                if k in prefixes:
                    heads[prefixes.index(k), live] = out[live]
            out[live] = out[live] * _STEP + _RANDOM[self.data[self.start[live] + k]]
        for i in np.flatnonzero(length > _SHORT):
            tail = _RANDOM[self.data[self.start[i] + _SHORT : self.end[i]]]
            powers = np.cumprod(np.full(len(tail), _STEP, np.uint64))
            tail[:-1] *= powers[-2::-1]
            out[i : i + 1] = out[i : i + 1] * powers[-1:] + tail.sum(dtype=np.uint64)
        return np.vstack([mix(out)[None], np.where(heads, mix(heads), heads)]) if prefixes else mix(out)


def phrase_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive word hashes, by first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = out * _STEP + words[k : len(words) - n + 1 + k]
    return mix(out)
