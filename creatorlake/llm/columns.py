"""Columns computed from a table's texts in Arrow batches, beside the columns it has."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from creatorlake.llm.words import pieces, text_column


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_batches_small(spark: SparkSession, rows: int = 1_000) -> None:
    """Send texts to Python in batches of so many rows, unless the session sets a number itself.

    Spark's usual number suits short rows; with texts, each task would hold tens of megabytes
    several times over.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, str(rows))


def with_text_columns(
    docs: DataFrame, fields: str, compute: Callable[[pa.Array, pa.RecordBatch], Mapping[str, object]]
) -> DataFrame:
    """``docs`` with the columns in ``fields``, which replace columns of the same name.

    ``compute`` gets the texts of some rows, null ones as empty, and the rows themselves.
    """
    added = _parse_datatype_string(fields)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            for at, to in pieces(texts):
                rows = batch.slice(at, to - at)
                new = compute(texts.slice(at, to - at), rows)
                columns = {f.name: rows.column(rows.schema.get_field_index(f.name)) for f in kept}
                yield pa.record_batch(columns | {f.name: new[f.name] for f in added})
            pa.default_memory_pool().release_unused()

    keep_batches_small(docs.sparkSession)
    return docs.mapInArrow(extend, StructType([*kept, *added]))


def set_aside(docs: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Rename the columns of ``docs`` that a computation needs the names of."""
    return docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c.lower() in names})


def restore(result: DataFrame, docs: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The columns of ``docs`` in ``result``, under their own names."""
    return result.select(*(F.col(f"_own_{c}" if c.lower() in names else c).alias(c) for c in docs.columns))
