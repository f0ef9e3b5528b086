"""Lineage cuts: readable by the application that made them, gone after it."""

import os
import subprocess
import sys
import time

JOB = """
from cartonwise.checkpoints import materialize
from cartonwise.session import build_session

spark = build_session(checkpoint_dir={root!r}, master="local[2]")
cut = materialize(spark.range(5))
spark.range(3).write.parquet({root!r} + "/cartonwise/kept")
assert cut.count() == 5 and cut.inputFiles()[0].count("/cuts/") == 1
"""


def test_cuts_are_deleted_with_their_application(tmp_path):
    root = str(tmp_path / "shared")
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", JOB.format(root=root)], cwd=package, check=True, timeout=120)
    deadline = time.monotonic() + 60  # the JVM ends a little after Python
    while os.listdir(f"{root}/cartonwise/cuts") and time.monotonic() < deadline:
        time.sleep(0.2)
    assert os.listdir(f"{root}/cartonwise/kept") and os.listdir(f"{root}/cartonwise/cuts") == []
