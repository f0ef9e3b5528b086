"""Writing results: snapshots, run-date logs and balanced CSV upload files.

Every write is idempotent: a snapshot is a new version of its table, and a log replaces only the
partitions (run dates, invoice dates) of the run. A job stopped at any point and rerun therefore leaves
the same outputs and never doubles a log row.
"""

from __future__ import annotations

import datetime as dt
import math
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.checkpoints import materialize
from cartonwise.operators.ranking import row_positions
from cartonwise.sources.csv import CSV_OPTIONS, read_csv_table, write_csv_table


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return it as written.

    Earlier versions stay readable for whoever has them open; ``read_snapshot`` gives the newest.
    """
    version = f"{path}/{time.time_ns():020d}"
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def read_snapshot(spark, path: str) -> DataFrame | None:
    """The newest version that was written to its end, or None."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    done = root.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS"))
    versions = sorted(f.getPath().getParent().toString() for f in done or [])
    return spark.read.parquet(versions[-1]) if versions else None


def _exists(spark, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def write_dated_extract(df: DataFrame, folder: str, name: str, as_of: dt.date, keep_empty: bool = True) -> DataFrame | None:
    """Write ``df`` as the CSV data set ``name_yyyy-MM-dd.csv`` and return it as read back.

    Replaces the extract of the same date only. With ``keep_empty`` off, a first extract without rows
    is not written; over an earlier one of that date it is, so that no old rows stay. ``file_name``
    is added to the returned rows.
    """
    spark, file_name = df.sparkSession, f"{name}_{as_of:%Y-%m-%d}.csv"
    path = f"{folder}/{file_name}"
    if not keep_empty and not _exists(spark, path) and df.isEmpty():
        return None
    write_csv_table(df, path)
    return read_csv_table(spark, path, df.schema).withColumn("file_name", F.lit(file_name))


def write_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Replace the partition ``column=value`` of the log at ``path``, also when ``df`` has no rows.

    The rows go straight to the partition's folder from the tasks that make them.
    """
    df.drop(column).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{column}={value}")


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` into the log at ``path``, replacing only the partitions present in ``df``.

    Rows of one partition are gathered into few files, a large partition into several.
    """
    (
        df.hint("rebalance", F.col(partition_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_log(spark, path: str) -> DataFrame | None:
    """The log at ``path``, or None if nothing was written to it yet."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    # A run without rows leaves a folder that has no table in it. As for Spark, ``_name=value`` holds data.
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    if all(name[0] in "_." and "=" not in name for name in names):
        return None
    return spark.read.parquet(path)


def append_prediction_log(upload: DataFrame, path: str, run_date: dt.date) -> None:
    """Stamp base-unit predictions with the run date and replace that run date in the log."""
    write_partition(upload, path, "run_date", run_date)


def chunk_sizes(n: int, max_rows: int) -> list[int]:
    """Balanced file sizes: ceil(n / max_rows) files differing by at most one, larger first."""
    if n == 0:
        return []
    k = math.ceil(n / max_rows)
    base, extra = divmod(n, k)
    return [base + 1] * extra + [base] * (k - extra)


def assign_chunks(df: DataFrame, key_cols: list[str], n: int, max_rows: int) -> DataFrame:
    """Number rows by key order (distributed) and give each its 1-based balanced chunk."""
    k = len(chunk_sizes(n, max_rows))
    base, extra = divmod(n, k) if k else (0, 0)
    big = base + 1
    pos = F.col("position")
    chunk = F.when(pos < F.lit(extra * big), F.floor(pos / F.lit(big)) + 1).otherwise(
        F.lit(extra) + F.floor((pos - F.lit(extra * big)) / F.lit(max(base, 1))) + 1
    )
    return row_positions(df, key_cols).withColumn("chunk", chunk.cast("int")).drop("position")


def export_chunks(df: DataFrame, out_dir: str, as_of: dt.date, max_rows: int = 5000,
                  key_cols: tuple[str, ...] = ("sku", "uom")) -> DataFrame:
    """Write ``df`` as balanced CSV files ``yyyyMMdd_upload_i.csv`` with a header.

    The files of one run date live in ``out_dir/yyyyMMdd/``, which the write replaces, so a rerun
    leaves exactly the new files, and one without rows leaves none. Returns the rows with their
    ``chunk`` and ``file_name``.
    """
    spark = df.sparkSession
    stamp = as_of.strftime("%Y%m%d")
    folder = f"{out_dir.rstrip('/')}/{stamp}"
    n = df.count()
    chunked = assign_chunks(df, list(key_cols), n, max_rows).withColumn(
        "file_name", F.concat(F.lit(f"{stamp}_upload_"), F.col("chunk").cast("string"), F.lit(".csv"))
    )
    if n == 0 and not _exists(spark, folder):
        return chunked
    chunked = materialize(chunked)
    k = len(chunk_sizes(n, max_rows))
    (
        chunked.drop("file_name")
        .repartition(max(k, 1), "chunk")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .options(**CSV_OPTIONS)
        .partitionBy("chunk")
        .csv(folder)
    )
    _name_chunk_files(spark, folder, stamp, k)
    return chunked


def _name_chunk_files(spark, folder: str, stamp: str, k: int) -> None:
    """Move each chunk's single part file to its published name (all paths made by this write)."""
    jvm = spark._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for i in range(1, k + 1):
        parts = fs.globStatus(Path(f"{folder}/chunk={i}/part-*"))
        if len(parts) != 1:
            raise RuntimeError(f"chunk {i}: expected one data file, found {len(parts)}")
        target = Path(f"{folder}/{stamp}_upload_{i}.csv")
        if not fs.rename(parts[0].getPath(), target):
            raise RuntimeError(f"chunk {i}: could not name {target}")
        fs.delete(Path(f"{folder}/chunk={i}"), True)
