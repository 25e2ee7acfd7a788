"""Serving reads what was last published for an input, and says what is missing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchday import jobs
from matchday.plans import published, refresh
from matchday.plans.layers import Layers


@pytest.fixture(scope="module")
def root(spark, data_dir, scratch):
    """A copy of the smallest tables, so that no other test has published for it."""
    folder = scratch / "published_input"
    for name in ("feed_teams", "feed_fixtures", "feed_incidents", "history_teams", "history_players", "history_matches", "landed_files"):
        spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet")).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


NAMESPACES = {table: f"own_{namespace}" for table, namespace in refresh.PUBLISHED_TABLES.items()}


def test_summary_comes_from_published_tables(spark, root, scratch, monkeypatch):
    with pytest.raises(refresh.NotReadyError, match="event_log"):
        jobs.serving_summary(spark, root)
    rows = {r["table_name"]: r["row_count"] for r in refresh.full_refresh(spark, root, str(scratch / "own"), namespaces=NAMESPACES).collect()}
    summary = published.serving_summary(spark, root, NAMESPACES).first().asDict()
    saved = spark.read.parquet(str(scratch / "own" / "run_summary")).first().asDict()
    assert summary == {name: saved[name] for name in summary} and summary["events_created"] == rows["event_log"] > 0
    with pytest.raises(refresh.NotReadyError):
        jobs.serving_summary(spark, root)  # nothing under the default names

    # The default names belong to whichever input was published last.
    refresh.full_refresh(spark, root)
    monkeypatch.setattr(refresh, "write_table", None)  # nothing may be built from here on
    assert jobs.serving_summary(spark, root).first().asDict() == summary
    assert jobs.run_summary(spark, root).first().asDict() == saved
    status = jobs.latest_quality_status(spark, root).first()
    assert (status.failed_checks, status.event_log_rows) == (saved["quality_checks_failed"], rows["event_log"])
    lazy = Layers.from_folder(spark, root)
    order = lambda df: sorted(map(str, df.collect()))
    assert order(jobs.standings_query(spark, root)) == order(lazy.group_standings)
    assert order(jobs.facet_values(spark, root)) == order(
        lazy.fact_match.where("group_id is not null").select(F.col("group_id").alias("value")).distinct())
    assert jobs.tournament_kpis(spark, root).first().failed_checks == saved["quality_checks_failed"]
