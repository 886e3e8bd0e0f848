"""Toxicity scores from a factorization machine over hashed terms.

Terms are lower-cased words and the first four to seven bytes of longer words, hashed into a
fixed number of slots. Besides a weight, each term has a short vector, and each pair of terms
in a text adds the product of their vectors: an insult next to a group's name, or a second
insult in other words, counts for more than the sum of both. Every occurrence counts by the text's
length, so a word that a long text holds once weighs little.

A term has a weight if toxic and other labelled texts hold it so unequally often that chance hardly
explains it; their number grows with the labelled texts. The machine is fitted in small batches on a
bounded sample of them, of which only the terms with weights are kept. Every text is scored whole. Null texts are scored as empty ones, which get the share of
toxic texts that the model learnt for texts without any known term.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.columns import keep_batches_small
from creatorlake.llm.words import NOT_ALPHANUMERIC, Words, pieces, text_column
from creatorlake.sources.tables import table_path

SLOTS = 1 << 22
PREFIXES = (4, 5, 6, 7)
LENGTH_TERMS = 16
FOLDS, HELD_OUT_FOLD = 4, 2


@dataclass
class Machine:
    """``slots``: sorted slots of the chosen terms; then come the terms for the text's length."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot and text of every term occurrence, and each text's number of words."""
    words = Words(texts, NOT_ALPHANUMERIC, fold_case=True)
    hashes = words.hashes(PREFIXES)
    rows = np.broadcast_to(words.rows(), hashes.shape)
    kept = hashes != 0
    return (hashes[kept] % np.uint64(SLOTS)).astype(np.int64), rows[kept], np.diff(words.first)


def _known(texts: pa.Array, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text, in order: the index of each chosen term in it and of its length, and their values."""
    found, rows, sizes = _terms(texts)
    chosen = np.zeros(SLOTS, bool)
    chosen[slots] = True
    hit = chosen[found]
    width = len(slots) + LENGTH_TERMS
    lengths = np.minimum(np.log2(sizes + 1).astype(np.int64), LENGTH_TERMS - 1)
    places = np.concatenate([rows[hit] * width + np.searchsorted(slots, found[hit]), np.arange(len(sizes)) * width + len(slots) + lengths])
    places, times = np.unique(places, return_counts=True)
    terms, rows = places % width, places // width
    return terms, rows, np.where(terms < len(slots), times * 8 / np.sqrt(sizes[rows] + 16.0), 1.0)


def _sums(terms, rows, values, n, weights, factors):
    """Per text: the linear part, the summed vectors, and the sum over pairs of terms."""
    linear = np.bincount(rows, weights[terms] * values, n)
    parts = factors[terms] * values[:, None]
    total = np.stack([np.bincount(rows, p, n) for p in parts.T], axis=1)
    own = np.bincount(rows, (parts**2).sum(axis=1), n)
    return linear, total, 0.5 * ((total**2).sum(axis=1) - own)


def fit_machine(slots, terms, ends, values, labels, factors=6, steps=600, batch_rows=512, rate=0.02, decay=2e-4) -> Machine:
    """Logistic loss, some texts at each step, Adam. Text ``i`` has ``terms[ends[i]:ends[i + 1]]``."""
    size = len(slots) + LENGTH_TERMS
    rng = np.random.default_rng(7)
    state = [np.array([-2.0]), np.zeros(size), rng.normal(0, 0.05, (size, factors))]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    order = np.zeros(0, np.int64)
    for step in range(1, steps + 1):
        if len(order) < min(batch_rows, len(labels)):
            order = np.concatenate([order, rng.permutation(len(labels))])
        texts, order = order[:batch_rows], order[batch_rows:]
        n, sizes = len(texts), ends[texts + 1] - ends[texts]
        rows = np.repeat(np.arange(n), sizes)
        at = np.arange(len(rows)) + np.repeat(ends[texts] - np.cumsum(sizes) + sizes, sizes)
        known, value = terms[at], values[at]
        bias, weights, vectors = state
        linear, total, pairs = _sums(known, rows, value, n, weights, vectors)
        error = (1 / (1 + np.exp(-np.clip(bias + linear + pairs, -30, 30))) - labels[texts]) / n
        pull = error[rows] * value
        slope = (total[rows] - vectors[known] * value[:, None]) * pull[:, None]
        slopes = [
            np.array([error.sum()]),
            np.bincount(known, pull, size) + decay * weights,
            np.stack([np.bincount(known, s, size) for s in slope.T], axis=1) + decay * vectors,
        ]
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for k, s in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * s
            second[k] = 0.999 * second[k] + 0.001 * s**2
            state[k] = state[k] - pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-9)
    return Machine(slots, float(state[0][0]), state[1], state[2])


def machine_scores(machine: Machine, texts: pa.Array) -> np.ndarray:
    """Scores from 0 to 1."""
    terms, rows, values = _known(texts, machine.slots)
    linear, _, pairs = _sums(terms, rows, values, len(texts), machine.weights, machine.factors)
    return 1 / (1 + np.exp(-np.clip(machine.bias + linear + pairs, -30, 30)))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, least_gain: float = 4.0
) -> Machine:
    """Fit on at most ``max_rows`` labelled texts.

    Terms count whose share of toxic texts differs from that of others by about ``least_gain / 1.4``
    standard deviations.

    ``labels`` has doc_id and toxic; null labels are left out, and the larger label of a
    repeated doc_id counts.
    """
    keep_batches_small(docs.sparkSession)
    sample = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, label = text_column(batch), batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for at, to in pieces(column):
                found, rows, _ = _terms(column.slice(at, to - at))
                once = np.unique(rows * SLOTS + found)
                keys, counts = np.unique((once % SLOTS) * 2 + label[at + once // SLOTS], return_counts=True)
                yield pa.record_batch({"slot": keys // 2, "label": (keys % 2).astype(np.int32), "texts": counts})

    sizes = {r.label: r.n for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        prior = (toxic + 0.5) / (toxic + clean + 1)
        return Machine(np.zeros(0, np.int64), float(np.log(prior / (1 - prior))), np.zeros(LENGTH_TERMS), np.zeros((LENGTH_TERMS, 1)))
    share_toxic = (F.col("bad") + 0.5) / (toxic + 1)
    share_clean = (F.col("good") + 0.5) / (clean + 1)
    chosen = (
        texts.mapInArrow(spread, "slot long, label int, texts long")
        .groupBy("slot")
        .agg(F.sum(F.expr("if(label = 1, texts, 0)")).alias("bad"), F.sum(F.expr("if(label = 1, 0, texts)")).alias("good"))
        .where("bad + good >= 4")
        .select("slot", (F.abs(F.log(share_toxic / share_clean)) * F.sqrt(F.col("bad") + F.col("good") * toxic / clean)).alias("gain"))
        .where(F.col("gain") >= least_gain)
    )
    slots = np.sort(chosen.select("slot").toArrow().column(0).to_numpy())

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, label = text_column(batch), batch.column(1)
            for at, to in pieces(column):
                terms, rows, values = _known(column.slice(at, to - at), slots)
                ends = np.searchsorted(rows, np.arange(to - at + 1)).astype(np.int32)
                yield pa.record_batch({
                    "label": label.slice(at, to - at).cast(pa.int32()),
                    "terms": pa.ListArray.from_arrays(ends, terms.astype(np.int32)),
                    "weight": pa.ListArray.from_arrays(ends, values.astype(np.float32)),
                })

    table = texts.mapInArrow(occurrences, "label int, terms array<int>, weight array<float>").toArrow()
    sizes = np.concatenate([c.value_lengths().to_numpy() for c in table["terms"].chunks])
    terms, values = (np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]) for name in ("terms", "weight"))
    return fit_machine(slots, terms, np.cumsum([0, *sizes]), values, table["label"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and ``score`` of every row."""
    keep_batches_small(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = text_column(batch)
            for at, to in pieces(column):
                found = machine_scores(shared.value, column.slice(at, to - at))
                yield pa.record_batch({"doc_id": batch.column(0).slice(at, to - at), "score": found})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; a quarter of the ids is held out from the fit, for measuring."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(FOLDS))
    machine = train_toxicity(docs, labels.where(fold != HELD_OUT_FOLD))
    return score_toxicity(docs, machine).select(
        "doc_id",
        F.coalesce(fold == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
