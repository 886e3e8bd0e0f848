"""Fill-in-the-middle examples: documents cut in three, for models that learn to fill gaps.

A hash of a document's id decides whether it is cut, where, and in which order its parts come.
Cuts fall between units, which are words with the white space before them, or characters. The
places where units end are kept in a compressed set of positions, from which the place after any
number of units is read without a list of all of them.

Null texts count as empty. Empty texts, and texts that already hold a marker, stay as they are.
A row without an id is cut as if its id were the empty text. Repeated rows get the same cuts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.columns import with_text_columns
from creatorlake.llm.words import WHITE_SPACE, Words
from creatorlake.sources.tables import table_path

CHUNK = 1 << 16
MARKERS = ("<P>", "<S>", "<M>")

# Number of bits set in a byte, and the place of its k-th one.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ONES = _BITS.sum(axis=1, dtype=np.int64)
_PLACE = np.argsort(1 - _BITS, axis=1, kind="stable")


class SortedValues:
    """Few positions: each as a 16-bit number."""

    def __init__(self, low: np.ndarray):
        self.values = low.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.values[ranks].astype(np.int64)


class Bitmap:
    """Many positions: a bit for each place of the chunk."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(CHUNK, np.uint8)
        bits[low] = 1
        self.bytes = np.packbits(bits, bitorder="little")
        self.before = np.concatenate([[0], np.cumsum(_ONES[self.bytes])])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, ranks, side="right") - 1
        return byte * 8 + _PLACE[self.bytes[byte], ranks - self.before[byte]]


class Runs:
    """Positions that follow one another: the first of each run, and how many came before it."""

    def __init__(self, low: np.ndarray):
        self.before = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        self.first = low[self.before]

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, side="right") - 1
        return self.first[run] + ranks - self.before[run]


class PositionSet:
    """A compressed set of positions, in chunks that are each stored in the smallest of three forms."""

    def __init__(self, positions: np.ndarray):
        """``positions`` are sorted and distinct."""
        chunk = positions // CHUNK
        starts = np.flatnonzero(np.diff(chunk, prepend=-1))
        self.base = chunk[starts] * CHUNK
        self.before = np.append(starts, len(positions))
        self.chunks = [self._chunk(positions[a:b] - base) for a, b, base in zip(self.before, self.before[1:], self.base)]

    @staticmethod
    def _chunk(low: np.ndarray) -> SortedValues | Bitmap | Runs:
        sizes = {SortedValues: 2 * len(low), Bitmap: CHUNK // 8, Runs: 4 * np.count_nonzero(np.diff(low, prepend=-2) != 1)}
        return min(sizes, key=sizes.get)(low)

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The positions that have so many others before them; each rank is less than the size."""
        found = np.empty(len(ranks), np.int64)
        chunk = np.searchsorted(self.before, ranks, side="right") - 1
        for k in np.unique(chunk):
            mine = chunk == k
            found[mine] = self.base[k] + self.chunks[k].select(ranks[mine] - self.before[k])
        return found


def unit_ends(texts: pa.Array, units: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where units end, where texts begin and end, and the number of characters before each byte.

    White space at a text's end is a unit of its own. Positions are bytes in all texts together.
    """
    words = Words(texts, WHITE_SPACE, fold_case=False)
    leads = (words.data & 0xC0) != 0x80
    characters = np.concatenate([[0], np.cumsum(leads, dtype=np.int32)])
    if units == "characters":
        return np.flatnonzero(np.append(leads[1:], True)[: len(leads)]) + 1, words.bounds, characters
    last = words.bounds[1:][np.diff(words.bounds) > 0]
    return np.union1d(words.end, last), words.bounds, characters


def with_cuts(docs: DataFrame, units: str = "words") -> DataFrame:
    """``docs`` (text, draw_1, draw_2) with ``n`` units and the characters before both cuts.

    Each draw, by its remainder, picks one of the ``n + 1`` places between units.
    """
    if units not in ("words", "characters"):
        raise ValueError("units must be 'words' or 'characters'")

    def cuts(texts: pa.Array, rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        ends, bounds, characters = unit_ends(texts, units)
        first = np.searchsorted(ends, bounds, side="right")
        n = np.diff(first)
        places = PositionSet(ends)
        draws = np.sort([rows.column(f"draw_{k}").to_numpy() % (n + 1) for k in (1, 2)], axis=0)
        found = {"n": n}
        for name, units_before in zip(("first_cut", "second_cut"), draws):
            at = bounds[:-1].copy()
            inner = units_before > 0
            at[inner] = places.select((first[:-1] + units_before - 1)[inner])
            found[name] = (characters[at] - characters[bounds[:-1]]).astype(np.int64)
        return found

    return with_text_columns(docs, "n long, first_cut long, second_cut long", cuts)


def fill_in_middle(
    docs: DataFrame, seed: int = 42, cut_percent: int = 50, suffix_first_percent: int = 80,
    markers: tuple[str, str, str] = MARKERS, units: str = "words",
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every row of ``docs``.

    ``form`` is ``plain`` (the text itself), ``psm`` (prefix, suffix, middle) or ``spm`` (suffix,
    prefix, middle); ``markers`` stand before the prefix, the suffix and the middle.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw_{k + 1}") for k in range(4)]
    rows = with_cuts(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draw), units)
    text, first, second = F.col("text"), F.col("first_cut").cast("int"), F.col("second_cut").cast("int")
    plain = (text == "") | (F.col("draw_3") % 100 >= cut_percent)
    for marker in markers:
        plain = plain | F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(F.col("draw_4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    before_prefix, before_suffix, before_middle = map(F.lit, markers)
    prefix = F.concat(before_prefix, F.substring(text, F.lit(1), first))
    middle = F.concat(before_middle, F.substring(text, first + 1, second - first))
    suffix = F.concat(before_suffix, F.substring(text, second + 1, F.length(text)))
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id", "n", "form",
        F.when(cut, F.col("first_cut")).alias("prefix_chars"),
        F.when(cut, F.col("second_cut") - F.col("first_cut")).alias("middle_chars"),
        F.when(~cut, text).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)).alias("output"),
    )


def original_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    def part(marker: str) -> Column:
        # What follows the marker, up to the next marker of any kind.
        rest = F.split_part(output, F.lit(marker), F.lit(2))
        for other in markers:
            rest = F.split_part(rest, F.lit(other), F.lit(1))
        return rest

    prefix, suffix, middle = map(part, markers)
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))


def infilling_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of all documents' examples and of the texts rebuilt from them."""
    examples = fill_in_middle(spark.read.parquet(table_path(sf_dir, "documents")))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
