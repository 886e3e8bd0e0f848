"""The landing drop folder: files read whole, one JSON document each.

Landing rows keep the text exactly as delivered (no trimming, re-formatting or
validation) so that history can hold truncated or pretty-printed documents
verbatim; validity is a flag, not a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.functions.json import is_json_object, parse_json

LANDING_COLUMNS = (
    "file_path", "resource", "extracted_at", "extract_date", "payload", "is_valid_json", "payload_sha256",
)


def landing_rows(files: DataFrame) -> DataFrame:
    """One landing row per file: resource from the path, text decoded as UTF-8."""
    text = F.col("content").cast("string")
    return files.select(
        "file_path",
        F.split(F.col("file_path"), "/").getItem(1).alias("resource"),
        F.col("modified_at").alias("extracted_at"),
        F.to_date("modified_at").alias("extract_date"),
        text.alias("payload"),
        is_json_object(text, parse_json(text)).alias("is_valid_json"),
        F.sha2(F.col("content"), 256).alias("payload_sha256"),
    )


def scan_json_folder(spark: SparkSession, path: str, extracted_at: Column | None = None) -> DataFrame:
    """Read a folder of JSON documents, one row per file, text untouched.

    Files are read whole (a pretty-printed document spanning many lines stays
    one row). ``extracted_at`` defaults to the file's modification time.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    meta = F.col("_metadata")
    stamped = meta.getField("file_modification_time").cast("timestamp_ntz")
    at = stamped if extracted_at is None else extracted_at.cast("timestamp_ntz")
    text = F.col("value")
    return df.select(
        meta.getField("file_path").alias("file_path"),
        at.alias("extracted_at"),
        F.to_date(at).alias("extract_date"),
        text.alias("payload"),
        is_json_object(text, parse_json(text)).alias("is_valid_json"),
    )
