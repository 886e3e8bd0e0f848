"""Documents drawn so that the sample's words are distributed like those of a target corpus.

Words and runs of words are hashed into buckets. A bucket that is more frequent in the target than
in the corpus raises the weight of a document with each occurrence, and a rarer one lowers it. To
each weight a random number is added, drawn by document id from the distribution that makes the
highest sums a sample without replacement in proportion to the weights. The highest sums are drawn.

Words are runs of ASCII letters and digits and of other characters beyond ASCII, in lower case.
Null and empty texts have no words and weigh nothing; they, and texts with fewer words than asked
for, are scored but not drawn. Rows without an id come last among equal scores. Repeated rows count
and are drawn as often as they occur.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.columns import with_text_columns
from creatorlake.llm.words import NOT_ALPHANUMERIC
from creatorlake.sources.tables import table_path
from creatorlake.warehouse import Warehouse

# Upper-case letters to lower case, separators to spaces.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if b in NOT_ALPHANUMERIC else b for b in range(256))
_SPACES = regex.compile(rb" +")


def phrase_pattern(n: int) -> regex.Pattern:
    """``n`` whole words in a text whose words are separated by single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % (n - 1))


def text_features(text: bytes, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """A text's number of words and the bucket of each of its features, repeats included."""
    plain = _SPACES.sub(b" ", text.translate(_PLAIN)).strip(b" ")
    found = [
        np.fromiter(
            (zlib.crc32(plain[a:b]) for a, b in map(regex.Match.span, pattern.finditer(plain, overlapped=True))), np.int64
        )
        for pattern in patterns
    ]
    return len(found[0]), (np.concatenate(found) % buckets).astype(np.int32)


def with_features(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and ``features`` (buckets of all runs of 1 to ``longest`` words)."""
    def features(texts: pa.Array, _) -> dict[str, pa.Array]:
        patterns = [phrase_pattern(n) for n in range(1, longest + 1)]
        sizes, found = zip(*(text_features(x.as_py(), patterns, buckets) for x in texts.cast(pa.large_binary())))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return {"n_words": pa.array(sizes, pa.int64()), "features": pa.ListArray.from_arrays(ends, np.concatenate(found))}

    return with_text_columns(docs, "n_words long, features array<int>", features).select(
        *[c for c in ("doc_id",) if c in docs.columns], "n_words", "features"
    )


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Occurrences of each bucket; what comes to the driver is bounded by the number of buckets."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"bucket": seen, "n": total[seen]})

    found = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What an occurrence adds to a weight, in thousandths: the log of both smoothed shares' ratio."""
    corpus_total, target_total = (float(x.sum()) + len(x) for x in (corpus, target))
    return np.array([
        math.floor(1000 * math.log((t + 1) * corpus_total / ((s + 1) * target_total)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def importance_sample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
    longest: int = 1, buckets: int = 10_000, seed: int = 2024,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn: those with the
    highest scores, ties to the smaller id. They have ranks from 1; the others have none.
    """
    spark = docs.sparkSession
    tables = Warehouse.for_run(spark, "resampling")
    features = tables.write(with_features(docs.select("doc_id", "text"), longest, buckets), "scratch", "features")
    target_features = with_features(target.select("text"), longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(target_features, buckets))

    def weigh(batches):
        for batch in batches:
            lists = batch.column(2)
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_words": batch.column(1),
                "n_features": np.diff(ends), "weight": sums[ends[1:]] - sums[ends[:-1]],
            })

    weighed = features.select(F.col("doc_id").cast("long"), "n_words", "features").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long"
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
        (F.col("n_words") >= least_words).alias("may_be_drawn"),
    )
    return ranked(scored, percent, tables)


def ranked(scored: DataFrame, percent: int, tables: Warehouse) -> DataFrame:
    """Number the drawn rows of ``scored`` by falling score.

    Rows are dealt to tasks by ranges of their order and stored with their place in the range. A
    row's rank is that place plus the sizes of the ranges before it.
    """
    order = [F.desc("may_be_drawn"), F.desc("score"), F.asc_nulls_last("doc_id")]
    ranges = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = tables.write(ranges.withColumn("place", F.monotonically_increasing_id()), "scratch", "ranges")
    # The upper bits of a place are the number of its range.
    part = F.shiftright("place", 33)
    sizes = stored.groupBy(part.alias("part")).agg(
        F.count("*").alias("rows"), F.count_if("may_be_drawn").alias("candidates")
    ).orderBy("part").collect()
    before = np.cumsum([0, *(r["rows"] for r in sizes)]).tolist()
    drawn = sum(r["candidates"] for r in sizes) * percent // 100
    offsets = stored.sparkSession.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part long, earlier long")
    rank = F.col("earlier") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return stored.withColumn("part", part).join(F.broadcast(offsets), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )


def drawn_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ids ``sample``, a result of ``importance_sample``, has drawn."""
    return docs.join(sample.where("rank IS NOT NULL").select("doc_id").distinct(), "doc_id", "left_semi")


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, scored and ranked by how much their words are those of the benchmark."""
    return importance_sample(*(spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "benchmark")))
