"""Read downloaded files from landing folders as payload DataFrames.

A feed's folder holds one file per fetch: ``load-<ingest_seq>/<payload id>@<symbol>.<extension>``.
The symbol is URL-encoded, and a retry has ``.retry`` after its id. A name that would be too
long for the file system continues in a subfolder that starts with ``@``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.csv_text import parse_csv_rows
from barsmith.functions.dates import timestamp_literal
from barsmith.operators.decode.payloads import EMPTY, MISNAMED
from barsmith.schemas import LANDED_FRAMES, LANDED_RESPONSES

_FILE_PATH_PATTERN = (
    r"/load-(-?[0-9]{1,19})/(-?[0-9]{1,19})(\.retry)?@([^/]*(?:/@[^/]*)*)\.\w+\z"
)
_MAX_NAME_LENGTH = 200

# Spark packs about 32 small files into a split, which is too little data for a task or an output file.
_SPLITS_PER_TASK = 64


def landing_path(
    ingest_seq_col: str, payload_id_col: str, symbol_col: str, extension: str
) -> Column:
    """Build the file path of a first fetch attempt, relative to its feed's folder."""
    encoded_symbol = F.regexp_replace(
        F.url_encode(symbol_col), f"(.{{{_MAX_NAME_LENGTH}}})(?=.)", "$1/@"
    )
    return F.format_string(
        f"load-%d/%d@%s.{extension}", ingest_seq_col, payload_id_col, encoded_symbol
    )


def read_response_files(spark: SparkSession, folder: str, vendor: str) -> DataFrame:
    """Read a folder of CSV or JSON response bodies as successful responses from ``vendor``."""
    return (
        _read_files(spark, folder)
        .withColumnRenamed("payload_id", "response_id")
        .withColumns({"source": F.lit(vendor), "status_code": F.lit(200)})
        .select(*LANDED_RESPONSES.columns)
    )


def read_frame_files(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read a folder of CSV files as frames of ``feed``, using each header row as column labels."""
    lines = F.col("lines")
    return (
        _read_files(spark, folder)
        .withColumnRenamed("payload_id", "frame_id")
        .withColumns({"feed": F.lit(feed), "lines": parse_csv_rows(F.col("body"))})
        .withColumns(
            {
                "column_labels": F.get(lines, 0),
                "cells": F.slice(lines, 2, F.size(lines)),
            }
        )
        .select(*LANDED_FRAMES.columns)
    )


def frames_from_table(
    downloads_df: DataFrame, feed: str, exchange_tz: str = "UTC"
) -> DataFrame:
    """Convert a typed table in the vendor's schema, such as saved Parquet, to frames of ``feed``.

    Each row must identify its download with ``frame_id``, ``vendor_symbol``, ``ingest_seq`` and
    ``fetched_at``. Timezone-aware timestamps in vendor columns are converted to ``exchange_tz``.
    """
    key_columns = ("frame_id", "vendor_symbol", "ingest_seq", "fetched_at")
    # Vendor column names may contain dots or differ only in case, so rename them by position.
    aliases = [
        name if name in key_columns else f"_{i}"
        for i, name in enumerate(downloads_df.columns)
    ]
    renamed_df = downloads_df.toDF(*aliases)
    cells = (
        (
            _to_local_time(name, exchange_tz) if dtype == "timestamp" else F.col(name)
        ).cast("string")
        for name, dtype in renamed_df.dtypes
        if name not in key_columns
    )
    vendor_columns = [name for name in downloads_df.columns if name not in key_columns]
    return (
        renamed_df.groupBy(*key_columns)
        .agg(F.collect_list(F.array(*cells)).alias("cells"))
        .withColumns({"feed": F.lit(feed), "column_labels": F.lit(vendor_columns)})
        .select(*LANDED_FRAMES.columns)
    )


def _to_local_time(timestamp_col: str, timezone: str) -> Column:
    utc = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp_col),
        timestamp_literal(datetime(1970, 1, 1)),
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc)


def find_invalid_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``misnamed`` or ``empty`` files, which yield no payload, with their path in ``detail``."""

    def decode_path(uri_col: str) -> Column:
        without_scheme = F.regexp_replace(uri_col, "^[^/]*/+", "/")
        return F.url_decode(F.replace(without_scheme, F.lit("+"), F.lit("%2B"))).alias(
            "path"
        )

    files_df = _scan_binary_files(spark, folder)
    jvm = spark._jvm
    # A scan returns no row for a zero-byte file. Such files appear only in Spark's file listing.
    file_uris = jvm.scala.Predef.genericWrapArray(files_df._jdf.inputFiles()).toList()
    listing = spark._jsparkSession.createDataset(
        file_uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    has_valid_name = F.col("path").rlike(_FILE_PATH_PATTERN)
    valid_df = files_df.select(decode_path("_metadata.file_path")).filter(
        has_valid_name
    )
    return (
        DataFrame(listing.toDF(), spark)
        .select(decode_path("value"))
        .join(valid_df, "path", "left_anti")
        .select(
            *_payload_key_columns(),
            F.when(has_valid_name, EMPTY).otherwise(MISNAMED).alias("reason"),
            F.col("path").alias("detail"),
        )
    )


def _scan_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)


def _extract_path_group(group_index: int) -> Column:
    return F.regexp_extract("path", _FILE_PATH_PATTERN, group_index)


def _payload_key_columns() -> list[Column]:
    return [
        _extract_path_group(1).try_cast("long").alias("ingest_seq"),
        _extract_path_group(2).try_cast("long").alias("payload_id"),
        F.try_url_decode(F.replace(_extract_path_group(4), F.lit("/@"))).alias(
            "vendor_symbol"
        ),
    ]


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per correctly named file, using its modification time as ``fetched_at``."""
    files_df = _scan_binary_files(spark, folder)
    num_partitions = files_df.rdd.getNumPartitions() // _SPLITS_PER_TASK
    return (
        files_df.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism))
        .filter(F.col("path").rlike(_FILE_PATH_PATTERN))
        .select(
            *_payload_key_columns(),
            F.when(_extract_path_group(3) == "", 1).otherwise(2).alias("attempt"),
            _to_local_time("modificationTime", "UTC").alias("fetched_at"),
            F.col("content").cast("string").alias("body"),
        )
    )
