"""Quality of documents, from two classifiers that teach each other.

One classifier sees only a document's text, the other only what is known about it: source,
language and length. Both start from the same labelled documents. In each round, each marks the
unlabelled documents that it is surest of, and the other learns from them. Their scores are
calibrated on labelled documents that neither learnt from, and combined as independent evidence.

Both are additive: each feature is cut into bins, and each bin has a weight. They are fitted to
bounded samples of labelled and unlabelled documents; every document is scored, on its whole
text. Null texts are scored as empty ones. Without labels of both kinds, all documents score
the share of good labels (one half without any).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.columns import restore, set_aside, with_text_columns
from creatorlake.llm.words import WHITE_SPACE, Words
from creatorlake.sources.tables import table_path

BINS = 16
SOURCE_BINS = 256
SCORES = ("text_score", "metadata_score", "quality_score")


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text: its length, and shares that tell prose from junk."""
    words = Words(texts, WHITE_SPACE, fold_case=False)
    n, data, bounds = len(texts), words.data, words.bounds

    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    letters = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    upper = (data >= 65) & (data <= 90)
    digits = (data >= 48) & (data <= 57)
    space = data <= 32
    size, total = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(words.first), 1)
    rows, hashes = words.rows(), words.hashes()
    again = np.zeros(len(rows))
    again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    order = np.lexsort((hashes, rows))
    new = np.ones(len(rows), bool)
    new[1:] = (rows[order][1:] != rows[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(rows)))
    most = np.zeros(n)
    np.maximum.at(most, rows[order][new], runs)
    return np.stack([
        np.log2(np.diff(words.first) + 1),
        count(letters) / size,
        count(upper) / np.maximum(count(letters), 1),
        count(digits) / size,
        count(~letters & ~digits & ~space) / total,
        np.bincount(rows, words.end - words.start, n) / total,
        np.bincount(rows[order][new], minlength=n) / np.sqrt(total),
        most / total,
        np.bincount(rows, again, n) / total,
    ], axis=1)


@dataclass
class Bins:
    """Weights of binned features; ``edges`` is None where features are bins already."""

    edges: np.ndarray | None
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def codes(self, features: np.ndarray) -> np.ndarray:
        if self.edges is None:
            return features.astype(np.int64)
        return np.stack([np.searchsorted(e, f) for e, f in zip(self.edges, features.T)], axis=1)

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Calibrated log odds of a good document."""
        raw = self.bias + sum(w[c] for w, c in zip(self.weights, self.codes(features).T))
        return self.shift + self.slope * raw


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_bins(features: np.ndarray, labels: np.ndarray, binned: bool, steps: int = 300) -> Bins:
    """Logistic regression on the bins, by gradient steps scaled to each bin's rows."""
    edges = None if binned else np.quantile(features, np.arange(1, BINS) / BINS, axis=0).T
    size = SOURCE_BINS if binned else BINS
    model = Bins(edges, np.zeros((features.shape[1], size)), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))))
    codes = model.codes(features).T
    rows = [np.bincount(c, minlength=size) for c in codes]
    for _ in range(steps):
        error = labels - _sigmoid(model.margin(features))
        for k, c in enumerate(codes):
            pull = np.bincount(c, error, size) - 0.5 * model.weights[k]
            model.weights[k] += pull / (0.25 * rows[k] * len(codes) + 1)
    return model


def calibrate(model: Bins, features: np.ndarray, labels: np.ndarray) -> None:
    """Fit slope and shift of the log odds to documents that the model hasn't seen."""
    raw = model.margin(features)
    at, smooth = np.array([1.0, 0.0]), (labels * (len(labels) - 1) + 0.5) / len(labels)
    for _ in range(50):
        p = _sigmoid(at[0] * raw + at[1])
        w = p * (1 - p) + 1e-6
        slope = np.array([((smooth - p) * raw).sum() - 0.1 * (at[0] - 1), (smooth - p).sum()])
        curve = np.array([[(w * raw * raw).sum() + 0.1, (w * raw).sum()], [(w * raw).sum(), w.sum() + 1e-3]])
        at = at + np.clip(np.linalg.solve(curve, slope), -1, 1)
    model.slope, model.shift = max(float(at[0]), 0.0), float(at[1])


@dataclass
class Quality:
    views: list[Bins]
    prior: float

    def scores(self, views: list[np.ndarray]) -> list[np.ndarray]:
        """Score of each view, and of both."""
        margins = [m.margin(x) for m, x in zip(self.views, views)]
        both = sum(margins) - (len(margins) - 1) * self.prior if margins else np.full(len(views[0]), self.prior)
        return [_sigmoid(x) for x in (*(margins or [both, both]), both)]


def co_train(views, labels, pool, rounds: int = 4, each: int = 400, sure: float = 0.98) -> Quality:
    """``views`` and ``pool``: features per view of labelled and unlabelled documents."""
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return Quality([], prior)
    unseen = np.arange(len(labels)) % 4 == 3
    if len(np.unique(labels[unseen])) < 2 or len(np.unique(labels[~unseen])) < 2:
        unseen = np.zeros(len(labels), bool)
    check = unseen if unseen.any() else ~unseen
    known = [[x[~unseen]] for x in views]
    taught = [[labels[~unseen]] for _ in views]
    free = [np.ones(len(pool[0]), bool) for _ in views]
    for turn in range(rounds + 1):
        models = [fit_bins(np.concatenate(x), np.concatenate(y), binned=k == 1) for k, (x, y) in enumerate(zip(known, taught))]
        for model, x in zip(models, views):
            calibrate(model, x[check], labels[check])
        if turn == rounds or not len(pool[0]):
            break
        for k, model in enumerate(models):
            other, chance = 1 - k, _sigmoid(model.margin(pool[k]))
            for label, certainty in ((1.0, chance), (0.0, 1 - chance)):
                ready = np.flatnonzero(free[other] & (certainty >= sure))
                ready = ready[np.argsort(-certainty[ready], kind="stable")][:each]
                known[other].append(pool[other][ready])
                taught[other].append(np.full(len(ready), label))
                free[other][ready] = False
    return Quality(models, prior)


def _views(texts: pa.Array, source: pa.Array, lang: pa.Array) -> list[np.ndarray]:
    """Features of text and of metadata."""
    length = np.log2(np.asarray(pc.utf8_length(texts), float) + 1).astype(np.int64)
    return [text_features(texts), np.stack([np.asarray(source), np.asarray(lang), length], axis=1)]


def _with_metadata(docs: DataFrame) -> DataFrame:
    bins = [F.pmod(F.xxhash64(F.coalesce(c, F.lit(""))), F.lit(SOURCE_BINS)).cast("int") for c in ("source", "lang")]
    return docs.withColumns({"source_bin": bins[0], "lang_bin": bins[1]})


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_pool: int = 20_000) -> Quality:
    """Fit on at most so many labelled and unlabelled documents.

    ``labels`` has doc_id and quality; null labels are left out, and the smaller label of a
    repeated doc_id counts.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    labelled = known.orderBy(*order).limit(max_labelled)
    pool = docs.select("doc_id").join(known, "doc_id", "left_anti").where("doc_id IS NOT NULL").distinct()
    sample = labelled.unionAll(pool.orderBy(*order).limit(max_pool).withColumn("label", F.lit(-1)))
    chosen = _with_metadata(docs.select("doc_id", "text", "source", "lang").join(F.broadcast(sample), "doc_id"))

    def features(texts: pa.Array, rows: pa.RecordBatch) -> dict[str, object]:
        text, metadata = _views(texts, rows["source_bin"], rows["lang_bin"])
        rows_of = lambda x: pa.array(list(x.astype(float)), pa.list_(pa.float64()))
        return {"text": rows_of(text), "about": rows_of(metadata)}

    table = with_text_columns(
        chosen.select("doc_id", "label", "text", "source_bin", "lang_bin"), "text array<double>, about array<double>", features
    ).select("doc_id", "label", "text", "about").toArrow().sort_by("doc_id").combine_chunks()
    if not len(table):
        return Quality([], 0.0)
    labels_found = table["label"].to_numpy()
    views = [table[c].combine_chunks().flatten().to_numpy().reshape(len(table), -1) for c in ("text", "about")]
    own = labels_found >= 0
    return co_train([x[own] for x in views], labels_found[own].astype(float), [x[~own] for x in views])


def score_quality(docs: DataFrame, model: Quality) -> DataFrame:
    """``docs`` with ``text_score``, ``metadata_score`` and ``quality_score``, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pa.Array, rows: pa.RecordBatch) -> dict[str, object]:
        return dict(zip(SCORES, shared.value.scores(_views(texts, rows["source_bin"], rows["lang_bin"]))))

    return with_text_columns(_with_metadata(docs), ", ".join(f"{n} double" for n in SCORES), scores).drop("source_bin", "lang_bin")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, with their own columns."""
    names = (*SCORES, "source_bin", "lang_bin")
    scored = score_quality(set_aside(docs, names), train_quality(docs, labels))
    return restore(scored.where(F.col("quality_score") >= least), docs, names)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, and whether each is kept."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    model = train_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", "text_score", "metadata_score", "quality_score", (F.col("quality_score") >= 0.3).alias("kept")
    )
