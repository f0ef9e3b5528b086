"""The shared folder for state and lineage cuts, and materialising a DataFrame there.

Everything lives under the folder the cluster names in ``spark.checkpoint.dir``, so a job restarted
on another machine finds its state. Only a local session without that setting gets a private
temporary folder (as in tests); on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; the jobs keep their state there")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="cartonwise-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key] + "/rdd")
    return _LOCAL_FALLBACK[key]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    This cuts the lineage once, in one pass (an RDD checkpoint runs the lineage once to count
    and again to save), and the table survives the loss of any executor. It is deleted when the
    driver's JVM ends, so a DataFrame that has to outlast the application must be written elsewhere.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cartonwise/cuts/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)
