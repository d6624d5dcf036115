"""Writers: day-partitioned tables, append-once journals and text reports.

Plain Parquet has no transactions, so every writer here is written to be
safe to re-run: day tables replace whole partitions, stream batches replace
only themselves, and reports overwrite their folder.  A stop while
``overwrite_days`` publishes can leave a day without files, so use it only for
tables that can be derived again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir, work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if the path exists on the cluster's file system."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _files_of(spark: SparkSession, folder: str) -> list[str] | None:
    """Names of the files in a folder, None if there is no such folder."""
    fs, hpath = _fs(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else None


def overwrite_days(df: DataFrame, path: str, days: list[str], partition_col: str = "date_key") -> None:
    """Replace exactly the given day partitions of a table with the rows of ``df``.

    Rows outside ``days`` are dropped.  One job writes all days that have rows
    and publishes them when it commits.  A requested day that was stored before
    and has no rows now keeps its old files through that job; it is then
    overwritten with an empty file.  Other days are never touched.
    """
    spark = df.sparkSession
    parts = {day: os.path.join(path, f"{partition_col}={day}") for day in sorted(set(days))}
    before = {day: _files_of(spark, part) for day, part in parts.items()}
    (df.where(F.col(partition_col).isin(list(parts))).hint("rebalance", partition_col)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
    data_schema = T.StructType([f for f in df.schema.fields if f.name != partition_col])
    for day, part in parts.items():
        if before[day] is not None and _files_of(spark, part) == before[day]:
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(part)


def store_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Keep the rows of one stream batch under its number, by day if the rows have one.

    A repeated batch replaces its own files only, so the rows of other batches
    are never at risk and a stop at any point is mended by the repeat.
    """
    keys = ["batch_id"] + [c for c in ("date_key",) if c in df.columns]
    if "date_key" in df.columns:
        df = df.hint("rebalance", "date_key")  # few files a day; adaptive execution splits a large day
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))


def stored_days(spark: SparkSession, path: str, schema, batch_id: int) -> list[str]:
    """Days that a stored batch touches, read from its partition names."""
    if not path_exists(spark, path):
        return []
    days = read_batches(spark, path, schema).where(F.col("batch_id") == batch_id).select("date_key").distinct()
    return sorted(r[0] for r in days.collect() if r[0] is not None)


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches stored by ``store_batch``, with their numbers (empty if there are none yet)."""
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_days(spark: SparkSession, path: str, schema, days: list[str] | None = None,
              partition_col: str = "date_key") -> DataFrame:
    """Read a day-partitioned table (empty if it does not exist yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if days is not None:
        df = df.where(F.col(partition_col).isin(sorted(set(days))))
    return df.select(*schema.fieldNames())


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the finished versions of a table, ascending."""
    names = _files_of(spark, path) or []
    return sorted(int(n) for n in names if n.isdigit() and path_exists(spark, os.path.join(path, n, "_SUCCESS")))


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write the rows as the next version of a small table and read it back; a stop leaves the last version valid."""
    spark = df.sparkSession
    target = os.path.join(path, f"{max(_versions(spark, path), default=0) + 1:09d}")
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def latest_version(spark: SparkSession, path: str, schema) -> DataFrame:
    """The last finished version of a table (empty if there is none)."""
    found = _versions(spark, path)
    return spark.read.schema(schema).parquet(os.path.join(path, f"{found[-1]:09d}")) if found else spark.createDataFrame([], schema)


def write_csv_report(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                     quote_all: bool = False) -> None:
    """Write a text report; Spark's CSV writer escapes quotes and newlines."""
    (df.write.mode("overwrite").option("header", header).option("sep", sep)
       .option("quoteAll", quote_all).option("escape", '"').csv(path))


def written_report(rows: DataFrame, path: str | None, name: str) -> DataFrame:
    """Compute the rows once, write them as a pipe-separated report and return them.

    Without a path the report goes to a new folder under the session's shared checkpoint folder.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    write_csv_report(rows, path or work_dir(rows.sparkSession, name), sep="|")
    return rows
