"""Where the jobs keep their published tables, logs and restart state.

Each input data set gets its own folder under the shared checkpoint folder (see
``cartonwise.checkpoints``), so runs over different inputs never mix their state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from cartonwise.checkpoints import checkpoint_root


def workspace(spark: SparkSession, input_dir: str, *parts: str) -> str:
    """A folder for one input data set's outputs, e.g. ``workspace(spark, dir, "logs", "cost")``."""
    tag = hashlib.sha1(input_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "cartonwise", tag, *parts])


__all__ = ["workspace", "checkpoint_root"]
