"""A SparkSession configured for the weekly jobs.

Adaptive execution re-plans joins and partition counts from measured sizes: small sides become
broadcasts, tiny shuffles are coalesced, and a skewed join partition (the hot SKU's parcels) is
split. Timestamps carry no zone, so the session zone is pinned to UTC for any conversion.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "cartonwise", checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None, master: str | None = None,
                  ui: bool = False) -> SparkSession:
    """Session with the recommended settings; ``checkpoint_dir`` is the shared state folder.

    Batch runs start without the web UI and console progress bar unless ``ui`` is set.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", str(ui).lower()).config(
        "spark.ui.showConsoleProgress", str(ui).lower()
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
