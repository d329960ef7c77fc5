"""Scratch tables go below the shared folder the session names."""

import os
import subprocess
import sys

from strata.session import new_workspace, shared_scratch
from strata.sources.warehouse import scratch_warehouse


def test_scratch_follows_the_checkpoint_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_scratch(spark) == root
    first, second = new_workspace(spark, "x"), new_workspace(spark, "x")
    assert first.startswith(root.rstrip("/") + "/strata/x-") and first != second


def test_scratch_warehouses_do_not_share_tables(spark):
    a, b = scratch_warehouse(spark, "iso"), scratch_warehouse(spark, "iso")
    a.append(spark.createDataFrame([(1,)], "v int"), "bronze", "t")
    assert a.exists("bronze", "t") and not b.exists("bronze", "t")
    assert a.name("bronze", "t") != b.name("bronze", "t")


def test_a_local_session_needs_no_scratch_setting(tmp_path):
    """In a process of its own, as Spark's defaults may name a folder here."""
    code = ("from strata.session import build_session, new_workspace\n"
            "spark = build_session('local[1]')\n"
            "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
            "path = new_workspace(spark, 'x')\n"
            "spark.range(3).write.parquet(path)\n"
            "assert new_workspace(spark, 'x').rsplit('/', 1)[0] == path.rsplit('/', 1)[0]\n")
    repository = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120,
                          env=os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": repository,
                                            "TMPDIR": str(tmp_path)})
    assert done.returncode == 0, done.stderr[-2000:]
