"""Incident reports, day-by-day standings and standings by canonical team."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from matchday.plans import crosswalk, incident_reports, standings
from matchday.plans.canonical import FACT_MATCH_SCHEMA
from matchday.plans.layers import Layers
from matchday.sources import landing

COUNTS = ["matches_played", "wins", "draws", "losses", "goals_for", "goals_against", "goal_difference", "points"]
INCIDENT = ("match_id string, event_type string, team_id string, player_id string, related_player_id string, "
            "event_detail string")


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return Layers.from_folder(spark, str(data_dir / "sf0.001"), materialise="tables")


def match(number, home, away, score, day, group="A"):
    """A made-up match of one tournament."""
    row = dict.fromkeys(f.name for f in FACT_MATCH_SCHEMA.fields)
    return tuple((row | {
        "match_id": f"M{number}", "tournament_id": "T", "competition_year": 2030, "group_id": group, "home_team_id": home,
        "away_team_id": away, "match_date": day, "status": "FINISHED" if score else "SCHEDULED", "source_name": "sample",
        "home_score": score and score[0], "away_score": score and score[1]}).values())


@pytest.fixture(scope="module")
def matches(spark):
    return spark.createDataFrame([
        match(1, "AA", "BB", (2, 1), "2030-06-01T18:00"), match(2, "AA", "CC", (0, 0), " 05/06/2030"),
        match(3, "BB", "CC", (1, 0), "2030-02-30"), match(4, "BB", "DD", None, "2030-06-09"),
        match(5, "EE", "FF", (1, 1), "2030-06-01", "B")], FACT_MATCH_SCHEMA)


@pytest.fixture(scope="module")
def teams(spark):
    return spark.createDataFrame([("AA", "Alpha"), ("BB", "Beta")], "team_id string, team_name string")


@pytest.fixture(scope="module")
def incidents(spark):
    # Made up: goals, cards and rows that name nobody or nothing known.
    return spark.createDataFrame([
        ("M1", "GOAL_SCORED", "AA", "a1", "a2", "Header"), ("M1", "GOAL_SCORED", " aa", "b9", "a2", " Own Goal"),
        ("M1", "GOAL_SCORED", "BB", "b1", None, None), ("M2", "GOAL_SCORED", "", "c1", " ", None),
        ("M1", "YELLOW_CARD", "AA", "a1", None, None), ("M4", "RED_CARD", "DD", "d1", None, None),
        ("M1", "RED_CARD", "EE", "e1", None, None), ("M9", "YELLOW_CARD", "AA", "a1", None, None),
        ("M3", "yellow_card", "BB", "b1", None, None), ("M3", "SUBSTITUTION", None, None, None, None)], INCIDENT)


def test_fair_play_counts_cards_of_the_groups_own_teams(matches, teams, incidents):
    got = {r["team_id"]: (r["team_name"], r["yellow_cards"], r["red_cards"], r["fair_play_points"])
           for r in incident_reports.fair_play_table(incidents, matches, teams).collect()}
    assert got == {"AA": ("Alpha", 1, 0, -1), "BB": ("Beta", 0, 0, 0), "CC": ("CC", 0, 0, 0), "DD": ("DD", 0, 1, -4)}


def test_fair_play_counts_cards_in_one_pass(matches, teams, incidents):
    plan = incident_reports.fair_play_table(incidents.where("event_detail is null"), matches, teams)
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("isnull(event_detail") == 1


def test_player_counts(spark, matches, incidents):
    players = spark.createDataFrame([("a1", "Ann", "AA")], "player_id string, player_name string, team_id string")
    rows = incident_reports.player_performance(incidents, matches, players).collect()
    got = {(r["tournament_id"], r["player_id"]): tuple(r)[3:] for r in rows}
    assert len(rows) == len(got)
    assert got == {
        ("T", "a1"): ("Ann", "AA", 1, 0, 0, 1, 0), (None, "a1"): ("Ann", "AA", 0, 0, 0, 1, 0),
        ("T", "a2"): (None, None, 0, 0, 1, 0, 0), ("T", "b9"): (None, None, 0, 1, 0, 0, 0),
        ("T", "b1"): (None, None, 1, 0, 0, 0, 0), ("T", "c1"): (None, None, 1, 0, 0, 0, 0),
        ("T", "d1"): (None, None, 0, 0, 0, 0, 1), ("T", "e1"): (None, None, 0, 0, 0, 0, 1)}


def test_scores_against_goals(matches, incidents):
    got = {r["match_id"]: tuple(r)[6:] for r in incident_reports.score_reconciliation(incidents, matches).collect()}
    assert got == {"M1": (2, 1, 0, True), "M2": (0, 0, 1, False), "M3": (0, 0, 0, False)}


def test_table_after_each_day(matches, teams):
    rows = standings.standings_history(matches, teams).where("group_id = 'A'").collect()
    points = defaultdict(dict)
    for r in rows:
        points[r["match_day"]][r["team_id"]] = (r["rank_in_group"], r["points"])
    assert points == {
        date(2030, 6, 1): {"AA": (1, 3), "CC": (2, 0), "DD": (3, 0), "BB": (4, 0)},
        date(2030, 6, 5): {"AA": (1, 4), "CC": (2, 1), "DD": (3, 0), "BB": (4, 0)},
        None: {"AA": (1, 4), "BB": (2, 3), "CC": (3, 1), "DD": (4, 0)}}


def test_last_day_equals_the_standings(layers):
    history = standings.standings_history(layers.fact_match, layers.dim_team)
    last = {}
    for r in history.collect():
        key = (r["tournament_id"], r["competition_year"], r["group_id"], r["team_id"])
        order = (r["match_day"] is None, r["match_day"] or date.min)
        if key not in last or order > last[key][0]:
            last[key] = order, tuple(r[c] for c in ("team_name", *COUNTS, "rank_in_group"))
    expected = {(r["tournament_id"], r["competition_year"], r["group_id"], r["team_id"]):
                tuple(r[c] for c in ("team_name", *COUNTS, "rank_in_group")) for r in layers.group_standings.collect()}
    assert {key: row for key, (_, row) in last.items()} == expected


def test_canonical_standings_keep_each_groups_sums(layers):
    mapped = standings.group_standings(
        crosswalk.canonical_matches(layers.fact_match, crosswalk.registrations(layers.raw)), layers.dim_team)
    assert mapped.join(layers.group_standings, ["tournament_id", "team_id"], "left_anti").count() > 0

    def sums(table):
        return Counter(tuple(r) for r in table.groupBy(*standings.GROUP_KEY).agg(*[F.sum(c) for c in COUNTS]).collect())

    assert sums(mapped) == sums(layers.group_standings)


def test_rules_of_the_crosswalk(spark):
    known = spark.createDataFrame([
        ("GHI", "GHANIA", "GHI"), ("T-1", "GHANIA", "GHI"), ("T-2", "YBWIA", None), ("YBW", "YBWIA", "YBW"),
        ("T-3", "TWICE", "AAA"), ("T-3", "TWICE", "BBB")], "id string, name string, code string")
    asked = spark.createDataFrame([("ghi ", False), ("T-1", False), ("T-2", False), ("T-3", False), ("Ybwia", True),
                                   ("Ghania", False)], "team_id string, named boolean")
    got = {r["team_id"]: r["canonical_team_id"] for r in crosswalk.canonical_ids(asked, known).collect()}
    assert got == {"ghi ": "GHI", "T-1": "GHI", "T-2": "YBW", "T-3": "T-3", "Ybwia": "YBW", "Ghania": "Ghania"}


def test_documents_are_one_json_value(spark):
    # Deliberately broken documents, made up for the test.
    texts = {'{"a":1}': True, ' [1] ': True, 'null': True, '"t"': True, '{"a":1,"a":2}': True, '{"a":1} x': False,
             '[1][2]': False, '1,2': False, '1] x': False, '': False, '{"a":': False}
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = [(f"landing/football_data/{k}/teams.json", t, None, 1) for k, t in enumerate(texts)]
    landed = spark.createDataFrame(rows, "path string, content string, modified_at timestamp, size bigint")
    got = {r["path"]: r["parses"] for r in landing.raw_payloads(landed).collect()}
    assert got == {path: texts[text] for path, text, *_ in rows}
