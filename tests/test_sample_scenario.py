"""End to end on an invented tournament: a group of four with two matches played.

Teams, venues and results below are made up for the test. In Group H, Tasvik
beats Velmora 2-1, Orneth and Quillaine draw 0-0, and Velmora-Orneth is to come.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import write_tables
from matchday.plans import canonical, marts, standings
from matchday.plans.layers import Layers

RAW = ["feed_teams", "feed_fixtures", "feed_incidents", "history_teams", "history_players",
       "history_matches", "landed_files"]

TEAMS = [(code, name, code, "NORTH", "H", code == "TAS", "2025-02-03T08:00:00Z")
         for code, name in [("TAS", "Tasvik"), ("VEL", "Velmora"), ("ORN", "Orneth"), ("QUI", "Quillaine")]]
FIXTURES = [(match, home, away, ground, town, "GROUP_STAGE", "H", day, "SCHEDULED", "2025-02-04T08:00:00Z")
            for match, home, away, ground, town, day in [
                ("H-71", "TAS", "VEL", "Harbour Park", "Lund Bay", "2026-03-07"),
                ("H-72", "ORN", "QUI", "Mill Field", "Oster", "2026-03-08"),
                ("H-73", "VEL", "ORN", "Old Quarry", "Velm", "2026-03-14")]]
INCIDENTS = [
    ("x1", "H-71", "MATCH_STARTED", 0, None, None, None, None, None, None, None),
    ("x2", "H-71", "GOAL_SCORED", 8, "TAS", "TAS-11", None, "long shot", None, None, None),
    ("x3", "H-71", "GOAL_SCORED", 33, "VEL", "VEL-09", "VEL-14", "tap-in", None, None, None),
    ("x4", "H-71", "YELLOW_CARD", 51, "VEL", "VEL-05", None, "late tackle", None, None, None),
    ("x5", "H-71", "SUBSTITUTION", 60, "TAS", "TAS-07", "TAS-19", None, None, None, None),
    ("x6", "H-71", "GOAL_SCORED", 77, "TAS", "TAS-19", None, "free kick", None, None, None),
    ("x7", "H-71", "MATCH_FINISHED", 94, None, None, None, None, 2, 1, "TAS"),
    ("x8", "H-72", "MATCH_STARTED", 0, None, None, None, None, None, None, None),
    ("x9", "H-72", "MATCH_FINISHED", 92, None, None, None, None, 0, 0, None),
]


@pytest.fixture(scope="module")
def layers(spark, data_dir, scratch):
    smallest = data_dir / "sf0.001"
    empty = {name: spark.read.parquet(str(smallest / f"{name}.parquet")).limit(0) for name in RAW}
    teams = spark.createDataFrame(TEAMS, empty["feed_teams"].schema)
    fixtures = spark.createDataFrame(FIXTURES, empty["feed_fixtures"].schema)
    inc_schema = empty["feed_incidents"].schema
    rows = [(*r, f"2026-03-08T15:{i:02d}:00Z") for i, r in enumerate(INCIDENTS)]
    incidents = (spark.createDataFrame(rows, T.StructType(inc_schema.fields[:-1]))
                 .withColumn("received_at", F.to_timestamp("source_timestamp")))
    tables = dict(empty, feed_teams=teams, feed_fixtures=fixtures, feed_incidents=incidents)
    return Layers.from_folder(spark, write_tables(spark, scratch / "sample_scenario", tables), materialise="tables")


def test_group_table(layers):
    rows = layers.group_standings.orderBy("rank_in_group").collect()
    assert {(r["competition_year"], r["group_id"]) for r in rows} == {(2026, "H")}
    assert [(r["team_name"], r["matches_played"], r["wins"], r["draws"], r["losses"], r["goals_for"],
             r["goals_against"], r["points"], r["rank_in_group"]) for r in rows] == [
        ("Tasvik", 1, 1, 0, 0, 2, 1, 3, 1),
        ("Orneth", 1, 0, 1, 0, 0, 0, 1, 2),      # level with Quillaine: by name
        ("Quillaine", 1, 0, 1, 0, 0, 0, 1, 3),
        ("Velmora", 1, 0, 0, 1, 1, 2, 0, 4)]


def test_qualification(layers):
    status = {r["team_id"]: r["qualification_status"] for r in layers.qualification_status.collect()}
    assert status == {"TAS": "QUALIFIED", "ORN": "QUALIFIED", "QUI": "IN_CONTENTION", "VEL": "IN_CONTENTION"}


def test_fact_match_fold(layers):
    matches = {r["match_id"]: r for r in layers.fact_match.collect()}
    assert [matches[k]["status"] for k in ("H-71", "H-72", "H-73")] == ["FINISHED", "FINISHED", "SCHEDULED"]
    # The ground comes from the schedule event, the score from the finish.
    assert (matches["H-71"]["stadium"], matches["H-71"]["home_score"], matches["H-71"]["away_score"]) == ("Harbour Park", 2, 1)


def test_counts(layers):
    assert (layers.event_log.count(), layers.fact_match_event.count()) == (16, 9)
    players = {r["player_id"]: r["player_name"] for r in layers.dim_player.collect()}
    assert set(players) == {"TAS-07", "TAS-11", "TAS-19", "VEL-05", "VEL-09", "VEL-14"}
    # A player seen only in the related role is named by id; primary roles stay unnamed.
    assert (players["VEL-14"], players["TAS-11"]) == ("VEL-14", None)
    [row] = layers.source_contribution.collect()
    assert (row["teams_count"], row["matches_count"], row["match_events_count"], row["finished_matches_count"],
            row["scheduled_matches_count"], row["live_matches_count"], row["event_log_count"]) == (4, 3, 9, 2, 1, 0, 16)


def test_points_rules_are_parameters(layers):
    from matchday.settings import PointsRules
    table = standings.group_standings(layers.fact_match, layers.dim_team, PointsRules(win=2, draw=5, loss=0))
    assert {r["team_id"]: r["points"] for r in table.collect()} == {"TAS": 2, "ORN": 5, "QUI": 5, "VEL": 0}


def test_marts_keep_keys(layers):
    center = marts.mart_match_center(layers.fact_match, layers.dim_team)
    assert center.count() == layers.fact_match.count()
    perf = marts.mart_team_performance(layers.group_standings).collect()
    assert {r["team_id"] for r in perf} == {"TAS", "VEL", "ORN", "QUI"}
    assert canonical.FACT_MATCH_COLUMNS == center.columns


def test_read_queries_on_stored_tables(layers):
    from matchday.plans import serving
    center, table, performance = layers.mart_match_center, layers.mart_group_standings, layers.mart_team_performance
    assert [r["match_id"] for r in serving.match_detail(center, "H-72").collect()] == ["H-72"]
    assert serving.match_detail(center, "none such").count() == 0
    assert {r["match_id"] for r in serving.matches_query(center, team_id="VEL").collect()} == {"H-71", "H-73"}
    assert serving.standings_query(table, competition_year="2026.0", group_id="H").count() == 4
    assert {r["status"]: r[1] for r in serving.matches_by_status(center).collect()} == {"FINISHED": 2, "SCHEDULED": 1}
    assert [r["team_id"] for r in serving.dynamic_filter(layers.dim_team, {"is_host": "True"}).collect()] == ["TAS"]
    profile = {r["team_id"]: r for r in serving.team_profile(layers.dim_team, performance, layers.fact_match).collect()}
    assert [(profile[t]["match_count"], profile[t]["performance_no"], profile[t]["points"]) for t in ("VEL", "TAS")] == [(2, 1, 0), (1, 1, 3)]
    assert serving.team_profile(layers.dim_team, performance, layers.fact_match, "none such").count() == 0


def test_integer_like_values(spark):
    from matchday.functions import text
    from matchday.plans import serving
    made = {"2006.0": "2006", " 7 ": "7", "2D": "2D", "1F": "1F", "0x1p3": "0x1p3", "1e3": "1000", "2.5": "2.5", "": None, "NaN": "NaN"}
    rows = spark.createDataFrame([(k,) for k in made], "v string").select("v", text.canonical_int_like("v").alias("c"))
    assert {r["v"]: r["c"] for r in rows.collect()} == made
    assert {k: serving.canonical_int_like_value(k) for k in made} == made
