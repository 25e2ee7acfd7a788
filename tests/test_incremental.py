"""Streaming ingest, incremental merges and partial refreshes agree with the
batch computation over the whole input."""

from __future__ import annotations

import json
import shutil
from collections import Counter

import pytest
from conftest import write_tables
from pyspark.sql import functions as F

from matchday import settings
from matchday.plans import canonical, events, refresh, standings
from matchday.scratch import written
from matchday.sources.tables import RawInputs
from matchday.streaming import documents
from matchday.streaming import incidents as stream_mod


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def test_latest_versions_rule(spark):
    # Made-up incidents: a correction arriving later, an exact repeat, a tie on received_at.
    from datetime import datetime
    t1, t2 = datetime(2026, 1, 1, 12, 0), datetime(2026, 1, 3, 12, 0)
    base = ("M1", "GOAL_SCORED", 10, "AAA", "AAA-09", None, "Header", None, None, None, "2026-01-01T12:00:00Z")
    data = [("E1", *base, t1), ("E1", *base[:2], 12, *base[3:], t2), ("E2", *base, t1), ("E2", *base, t1),
            ("E3", *base, t1), ("E3", *base[:6], "Volley", *base[7:], t1)]
    schema = ("source_event_id string, match_id string, event_type string, event_minute int, team_id string, "
              "player_id string, related_player_id string, event_detail string, home_score int, away_score int, "
              "winner_team_id string, source_timestamp string, received_at timestamp")
    got = {r["source_event_id"]: r for r in stream_mod.latest_versions(spark.createDataFrame(data, schema)).collect()}
    assert got["E1"]["event_minute"] == 12          # the later correction wins
    assert len(got) == 3                             # repeats collapse
    assert got["E3"]["event_detail"] == "Header"    # tie: smallest value column by column


def test_stream_with_restarts_equals_batch(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(stream_mod, "COMPLETE", 2)  # so that the third of three batches stores whole tables
    raw = RawInputs(spark, small)
    incidents = raw.feed_incidents
    landing = scratch / "incident_landing"
    # Land the table as three files in arrival order; run the stream after each.
    cuts = incidents.select(F.percentile_approx(F.unix_micros("received_at"), [0.33, 0.66]).alias("q")).first()["q"]
    parts = [F.unix_micros("received_at") <= cuts[0],
             (F.unix_micros("received_at") > cuts[0]) & (F.unix_micros("received_at") <= cuts[1]),
             F.unix_micros("received_at") > cuts[1]]
    target = str(scratch / "stream_target")
    landing.mkdir(parents=True, exist_ok=True)
    for i, cond in enumerate(parts):
        staged = scratch / f"arrival_{i}"
        incidents.where(cond).coalesce(1).write.mode("overwrite").parquet(str(staged))
        for part in staged.glob("part-*.parquet"):
            shutil.copy(part, landing / f"arrival_{i}.parquet")
        stream = stream_mod.IncidentStream(spark, small, target)
        stream.run_available(str(landing), "*.parquet")
    # A run with nothing new changes nothing.
    stream = stream_mod.IncidentStream(spark, small, target)
    stream.run_available(str(landing), "*.parquet")
    assert rows(stream.incidents()) == rows(stream_mod.latest_versions(incidents))

    sample_log = events.flat_feed_events(raw)
    expected = standings.group_standings(canonical.fact_match(sample_log), canonical.dim_team(sample_log))
    assert rows(stream.standings()) == rows(expected)


def test_streams_read_tables_of_one_file_or_many(spark, small, scratch):
    raw = RawInputs(spark, small)
    folder = scratch / "tables_in_parts"
    write_tables(spark, folder, {name: raw.table(name).repartition(3) for name in ("feed_teams", "feed_fixtures", "feed_incidents", "landed_files")})
    for job, name in ((stream_mod.streaming_event_ingest, "ingest"), (stream_mod.live_standings_stream, "live"),
                      (documents.landed_documents_stream, "documents")):
        whole, parts = (job(spark, str(root), str(scratch / f"{name}_{kind}")) for kind, root in (("whole", small), ("parts", folder)))
        assert rows(whole) == rows(parts) and whole.count() > 0


def test_deciding_events_fold_like_the_whole_log(spark, small):
    log = written(events.event_log(RawInputs(spark, small)), "log")
    decided = canonical.deciding_events(log)
    half = F.pmod(F.xxhash64("event_id", "payload_json"), F.lit(2)) == 0
    merged = canonical.deciding_events(log.where(half)).unionByName(canonical.deciding_events(log.where(~half)))
    expected = rows(canonical.fact_match(log))
    assert rows(canonical.fact_match(decided)) == expected == rows(canonical.fact_match(merged))
    assert decided.count() < 3 * sum(expected.values())


def test_columns_of_a_match_compare_places_instead_of_payloads(spark, small):
    plan = canonical.fact_match(events.event_log(RawInputs(spark, small)))._jdf.queryExecution().optimizedPlan().toString()
    folds = [line for line in plan.splitlines() if "min_by(home_score" in line]
    assert folds and all("_place" in line and "payload_json" not in line for line in folds)


def test_fact_match_upsert_reads_its_sources_once(spark, small, scratch, monkeypatch):
    logs, whole = [], events.event_log
    monkeypatch.setattr(events, "event_log", lambda *args: logs.append(args) or whole(*args))
    merged = refresh.fact_match_upsert(spark, small, "2018-01-01T00:00:00Z", str(scratch / "upsert_once"))
    assert len(logs) == 1
    assert rows(merged) == rows(canonical.fact_match(whole(RawInputs(spark, small))))


def test_fact_match_upsert_equals_full_fold(spark, small, scratch):
    raw = RawInputs(spark, small)
    full = canonical.fact_match(events.event_log(raw))
    target = str(scratch / "upsert")
    merged = refresh.fact_match_upsert(spark, small, "2018-01-01T00:00:00Z", target)
    assert rows(merged) == rows(full)
    again = refresh.fact_match_upsert(spark, small, "2018-01-01T00:00:00Z", target)
    assert rows(again) == rows(full)


def test_per_source_refresh_keeps_other_sources(spark, small, scratch):
    raw = RawInputs(spark, small)
    path = str(scratch / "partial_log")
    first = rows(refresh.per_source_refresh(spark, small, "history", path))
    whole = events.event_log(raw)
    assert first == rows(whole.where(F.col("source_name") == "history"))
    assert rows(refresh.per_source_refresh(spark, small, "history", path)) == first
    stored = spark.read.parquet(path).select(*whole.columns)
    assert rows(stored) == rows(whole)


def decoded(df):
    """Events with their payload decoded, as a multiset."""
    return Counter(str({**r.asDict(), "payload_json": sorted(json.loads(r["payload_json"]).items())}) for r in df.collect())


def test_documents_in_any_order_equal_the_batch_log(spark, small, scratch):
    # Made-up documents beside the stored ones: unreadable, followed by stray text that
    # looks like the end of a document, of the wrong shape, and with a suffix in capitals.
    made_up = [("landing/schedule/edition_9_1990/teams.json", '{"name": "no list"}'), ("landing/other/X.JSON", "{broken"),
               ("landing/api_football/league_1_season_1/teams.json", '{"response": []}, "end of document"')]
    raw = RawInputs(spark, small)
    extra = spark.createDataFrame(made_up, "path string, content string").selectExpr(
        "path", "timestamp '2026-01-01' as modified_at", "length(content) as size", "content")
    landed = raw.landed_files.unionByName(extra.select(*raw.landed_files.columns))
    standings_last = landed.select("*", F.when(F.col("path").contains("standings"), 2).otherwise(F.pmod(F.hash("path"), F.lit(2))).alias("part"))
    folder, target = scratch / "document_landing", str(scratch / "document_stream")
    folder.mkdir()
    for part in (1, 0, 2):
        staged = scratch / f"documents_{part}"
        standings_last.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(str(staged))
        for file in staged.glob("part-*.parquet"):
            shutil.copy(file, folder / f"{part}.parquet")
        documents.DocumentStream(spark, target).run_available(str(folder))
    stream = documents.DocumentStream(spark, target)
    stream.run_available(str(folder))  # nothing new
    sources = [events.SCHEDULE, *settings.PROVIDER_SOURCES]
    raw._cache["landed_files"] = landed
    expected = decoded(events.event_log(raw).where(F.col("source_name").isin(*sources)))
    assert decoded(stream.events()) == expected and len(expected) > 400
    rejected = {r["path"] for r in stream.rejected().collect()}
    assert {path for path, _ in made_up} <= rejected
    # A batch that is replayed, as after a stop before its end was saved, changes nothing.
    stream.merge(spark.read.schema(documents.LANDED).parquet(str(folder / "2.parquet")), 2)
    assert decoded(stream.events()) == expected
