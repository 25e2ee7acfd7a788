"""Each quality rule on small tables with planted violations (made up for the test)."""

from __future__ import annotations

import pytest

from matchday.plans import quality
from matchday.plans.canonical import FACT_MATCH_SCHEMA
from matchday.plans.standings import STANDINGS_SCHEMA


def fact(spark, rows):
    cols = [f.name for f in FACT_MATCH_SCHEMA.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, FACT_MATCH_SCHEMA)


def table(spark, rows):
    cols = [f.name for f in STANDINGS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], STANDINGS_SCHEMA)


@pytest.fixture(scope="module")
def matches(spark):
    g = {"tournament_id": "T", "competition_year": 2026, "group_id": "A"}
    return fact(spark, [
        {"match_id": "m1", "home_team_id": "X", "away_team_id": "X", **g, "status": "FINISHED",
         "home_score": 1, "away_score": 1, "source_name": "sample"},
        {"match_id": "m2", "home_team_id": "X", "away_team_id": "Y", **g, "status": "FT",
         "home_score": -1, "away_score": 0, "source_name": "sample"},
        {"match_id": "m3", "home_team_id": "X", "away_team_id": None, "home_score": -2, "source_name": "sample"},
        {"match_id": "API_FOOTBALL_MATCH_1", "source_name": "api_football", "status": "FINISHED",
         "home_score": 0, "away_score": -3, "source_entity_id": " "},
        {"match_id": "bad", "source_name": "football_data", "status": "done", "source_entity_id": "9"},
        {"match_id": "FOOTBALL_DATA_MATCH_2", "source_name": "football_data", "status": None,
         "source_entity_id": "2"},
    ])


def test_match_rules(matches):
    assert [r[0] for r in quality.match_has_two_different_teams(matches).collect()] == ["m1"]
    assert sorted(r[0] for r in quality.scores_non_negative(matches).collect()) == ["API_FOOTBALL_MATCH_1", "m2"]
    assert quality.api_matches_have_source_name(matches).count() == 0
    assert [r[0] for r in quality.api_matches_have_source_entity_id(matches).collect()] == ["API_FOOTBALL_MATCH_1"]
    statuses = {r["status"]: r["rows"] for r in quality.api_matches_have_canonical_status(matches).collect()}
    assert statuses == {"done": 1, None: 1}
    assert [r[0] for r in quality.api_finished_matches_have_non_negative_scores(matches).collect()] == \
        ["API_FOOTBALL_MATCH_1"]
    assert [r[0] for r in quality.api_match_ids_are_source_prefixed(matches).collect()] == ["bad"]


def test_standings_rules(spark, matches):
    g = {"tournament_id": "T", "competition_year": 2026, "group_id": "A"}
    st = table(spark, [
        {**g, "team_id": "X", "wins": 1, "draws": 1, "losses": 0, "points": 4, "goals_for": 2,
         "goals_against": 1, "goal_difference": 1, "rank_in_group": 1},
        {**g, "team_id": "Y", "wins": 0, "draws": 0, "losses": 1, "points": 1, "goals_for": 0,
         "goals_against": 1, "goal_difference": 0, "rank_in_group": 2},
        {**g, "team_id": "Z", "wins": 0, "draws": 0, "losses": 0, "points": None, "goals_for": 0,
         "goals_against": 0, "goal_difference": None, "rank_in_group": 3},
        {"tournament_id": "T", "competition_year": 2025, "group_id": "A", "team_id": "W", "points": 0,
         "wins": 0, "draws": 0, "losses": 0, "goals_for": 0, "goals_against": 0, "goal_difference": 0},
    ])
    assert sorted(r["team_id"] for r in quality.points_formula_correct(st).collect()) == ["Y", "Z"]
    assert sorted(r["team_id"] for r in quality.goal_difference_correct(st).collect()) == ["Y", "Z"]
    assert [tuple(r) for r in quality.group_not_mixed_across_tournament_years(st).collect()] == [("T", "A", 2)]
    found = {r["match_id"]: r["found"] for r in
             quality.finished_group_match_contributes_two_team_rows(matches, st).collect()}
    assert found == {"m1": 1}   # the self-match maps to one team; m2 maps to X and Y


def test_log_and_dimension_rules(spark):
    log = spark.createDataFrame([("e1", "GOAL_SCORED"), ("e1", "GOAL_SCORED"), ("e2", "goal_scored"),
                                 ("e3", None), ("e4", "TEAM_REGISTERED")], "event_id string, event_type string")
    assert [tuple(r) for r in quality.event_id_unique(log).collect()] == [("e1", 2)]
    assert {r["event_type"]: r["rows"] for r in quality.event_type_valid(log).collect()} == \
        {"goal_scored": 1, None: 1}
    events = spark.createDataFrame([("e1", None, "GOAL_SCORED", "X"), ("e2", "m", "RED_CARD", "Q"),
                                    ("e3", "m", "RED_CARD", None)],
                                   "event_id string, match_id string, event_type string, team_id string")
    dim = spark.createDataFrame([("X", "sample"), ("API_FOOTBALL_TEAM_1", "api_football"),
                                 ("T-1", "football_data")], "team_id string, source_name string")
    assert [tuple(r) for r in quality.match_id_present_for_match_events(events).collect()] == \
        [("e1", "GOAL_SCORED")]
    assert [r[0] for r in quality.team_id_exists_when_needed(events, dim).collect()] == ["Q"]
    assert [r[0] for r in quality.api_team_ids_are_source_prefixed(dim).collect()] == ["T-1"]


def test_ledger_rule(spark):
    ledger = spark.createDataFrame([("api_football_normalization", "failed"), ("history", "completed")],
                                   "source_name string, status string")
    got = {r["source_name"]: r["problem"] for r in quality.api_normalization_did_not_fail_run(ledger).collect()}
    assert got == {"api_football_normalization": "failed", "football_data_normalization": "missing"}


def test_report_and_gate(spark):
    counts = [("a", 0), ("b", 3), ("c", 0)]
    rows = {r["check_name"]: r for r in quality.quality_report(spark, counts).collect()}
    assert rows["b"]["passed"] is False and rows["b"]["violation_count"] == 3
    assert {r["status"] for r in rows.values()} == {"failed"}
    assert {(r["total_checks"], r["passed_checks"], r["failed_checks"]) for r in rows.values()} == {(3, 2, 1)}
    with pytest.raises(quality.QualityGateError, match="b"):
        quality.enforce_gate(counts)
    quality.enforce_gate([("a", 0)])


def test_details_name_first_offenders_in_order(spark):
    teams = spark.createDataFrame([(f"T{i:02d}",) for i in range(15, 0, -1)], "team_id string")
    checks = {"team_id_exists_when_needed": lambda: teams, "scores_non_negative": lambda: teams}
    counts = [("team_id_exists_when_needed", 15), ("scores_non_negative", 15)]
    details = quality.violation_details(checks, counts)
    assert details["team_id_exists_when_needed"] == \
        "15 violating row(s); first: " + ", ".join(f"T{i:02d}" for i in range(1, 11))
    assert "scores_non_negative" not in details
    row = {r["check_name"]: r for r in quality.quality_report(spark, counts, details).collect()}
    assert row["team_id_exists_when_needed"]["detail"].endswith("T10")
