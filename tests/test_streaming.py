"""Live results: readers always find a whole one, and a restarted stream goes on where it stopped."""

from __future__ import annotations

from backlog_analytics.sources.tables import read_fact
from backlog_analytics.streaming.fact_streams import latest_total_tile


def test_tile_after_a_restart(spark, small_dir, scratch_dir):
    fact = read_fact(spark, small_dir)
    middle = fact.count() // 2
    paths = [f"{scratch_dir}/{name}" for name in ("landing", "tile", "progress")]
    fact.where(f"id <= {middle}").write.parquet(paths[0])
    first = latest_total_tile(spark, *paths)
    before = first.collect()
    fact.where(f"id > {middle}").write.mode("append").parquet(paths[0])
    want = fact.groupBy("archive_date").agg({"total": "sum", "*": "count"}).orderBy("archive_date", ascending=False).first()
    found = latest_total_tile(spark, *paths).first()
    assert (found.latest_snapshot, found.latest_total_wait_list, found.rows_in_snapshot) == (want.archive_date, want["sum(total)"], want["count(1)"])
    assert first.collect() == before
