"""CSV hand-off of the star to the BI tool."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text form of timestamps in exported CSV files.
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])


def csv_options(timestamp_format: str = EXPORT_TIMESTAMP_FORMAT) -> dict[str, str]:
    """Header CSV, quotes doubled inside quoted values, padding kept."""
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": timestamp_format,
    }


def export_csv(df: DataFrame, path: str, single_file: bool = False,
               timestamp_format: str = EXPORT_TIMESTAMP_FORMAT, compression: str = "none") -> int:
    """Write ``df`` as header CSV under ``path``; returns the rows written.

    The count is taken by an observation during the write, so the data is
    read once. ``single_file`` funnels everything through one task and is
    meant only for small tables. ``compression`` (such as 'gzip') suits exports
    that are read by tools that know it.
    """
    obs = Observation("export")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**csv_options(timestamp_format), compression=compression).csv(path)
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             timestamp_format: str = EXPORT_TIMESTAMP_FORMAT) -> DataFrame:
    """Read an exported folder back with the table's schema."""
    return (spark.read.schema(schema).options(**csv_options(timestamp_format))
            .option("mode", "FAILFAST").option("multiLine", "true").csv(path))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files in a folder (commit markers excluded)."""
    sizes = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
             .load(path).agg(F.sum("length").alias("n")).first())
    return int(sizes["n"] or 0)


def export_marts(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                 single_file: bool = False) -> DataFrame:
    """Export each table to ``out_dir/<name>``, carrying on past failures.

    Returns one report row per table: status 'ok' or 'failed', rows written,
    the error text of a failure, and the bytes of the files written.
    """
    report = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        try:
            rows = export_csv(df, path, single_file=single_file)
            report.append((name, "ok", rows, None, folder_bytes(spark, path)))
        except Exception as exc:  # each failure is reported, the rest still export
            report.append((name, "failed", None, f"{type(exc).__name__}: {exc}", None))
    return spark.createDataFrame(report, REPORT_SCHEMA)
