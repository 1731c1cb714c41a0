"""A plain local session, in a process of its own since settings of a running session can't be taken back."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
RENUMBER = """
import sys
from backlog_analytics.plans.loading import renumber_fact_rows
from backlog_analytics.session import build_session, checkpoint_root
spark = build_session("local[2]", shuffle_partitions=4)
assert checkpoint_root(spark) == checkpoint_root(spark)
rows = renumber_fact_rows(spark, sys.argv[1])
assert sorted(r.new_id for r in rows.select("new_id").collect()) == list(range(1, rows.count() + 1))
print("numbered", rows.count() > 0)
"""


def test_checkpoints_without_a_configured_folder(small_dir, tmp_path):
    environment = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_SUBMIT")} | {"PYTHONPATH": ROOT}
    done = subprocess.run([sys.executable, "-c", RENUMBER, small_dir], cwd=tmp_path, env=environment, capture_output=True, text=True)
    assert "numbered True" in done.stdout, done.stderr[-3000:]
