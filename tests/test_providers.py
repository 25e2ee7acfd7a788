"""Provider documents made up for the test, including wrong-shaped nodes."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from matchday.plans import providers
from matchday.sources import landing

A_SET = "landing/api_football/league_9_season_2027"
B_SET = "landing/football_data/competition_7"

A_FIXTURES = {"response": [
    {"fixture": {"id": 90417, "date": "2027-04-03T15:30:00+00:00", "status": {"short": "FT", "long": "full time"},
                 "venue": {"name": " Arena ", "city": "Town"}},
     "league": {"id": 9, "name": "Cup", "season": 2027, "round": "Group A - 1"},
     "teams": {"home": {"id": 3301, "name": "Home"}, "away": {"id": 4478, "name": "Away"}},
     "goals": {"home": 4, "away": 3}, "score": {"fulltime": {"home": 4, "away": 3}}},
    5,
    {"fixture": {"id": None}, "league": {"id": 9}},
    {"fixture": {"id": "90455", "status": {"short": "mystery", "long": "1H"}},
     "league": {"id": 9, "name": "Cup", "season": 2027, "round": "Round of 16"},
     "teams": {"home": {"id": 3301}, "away": None},
     "goals": {"home": None, "away": None}, "score": {"fulltime": {"home": 3, "away": 1}}},
    {"fixture": {"id": 90502, "status": {"short": "NS"}}, "league": {"season": 2027},
     "goals": {"home": 1, "away": None}},
]}
A_TEAMS = {"response": [{"team": {"id": 3301, "code": "HOM", "name": "Norvania", "country": "X"}},
                        "scalar", {"team": {"id": None, "name": "No id"}},
                        {"team": {"id": 4478, "code": None, "name": "Away", "country": "Y"}}]}
A_STANDINGS = {"response": [{"league": {"standings": [
    [{"group": "Group A", "team": {"id": 3301}}, {"group": "Group A", "team": {"id": 4478}}],
    "not an array",
    [{"group": None, "team": {"id": 4478}}, 7],
]}}]}
A_EVENTS = {"response": [
    {"id": 1, "elapsed": 10, "type": "Goal", "detail": "Normal Goal", "fixture": {"id": 90417},
     "team": {"id": 4478}, "player": {"id": 5, "name": "P"}, "assist": {"id": None, "name": None}},
    {"id": 2, "elapsed": "20", "type": "Card", "detail": "Yellow Card", "fixture": None, "team": {"id": 3301}},
    {"id": 3, "elapsed": 30, "type": "Var", "detail": "Goal cancelled", "fixture": {"id": 90417}},
    {"id": None, "elapsed": 40, "type": "subst", "detail": None, "fixture": {"id": 90417},
     "team": {"id": 3301}, "player": {"id": 6}, "assist": {"id": 7, "name": "Q"}},
    {"id": 5, "elapsed": 50, "type": "Card", "detail": "Red Card", "fixture": {"id": 90417}, "team": {"id": 4478}},
]}
B_MATCHES = {"competition": {"id": 7, "name": "Champ"}, "matches": [
    {"id": 6120, "utcDate": "2027-05-09T10:15:00Z", "status": "SCHEDULED", "stage": "GROUP_STAGE",
     "group": "GROUP_A", "season": {"startDate": "2027-05-01"}, "homeTeam": {"id": 1, "name": "H"},
     "awayTeam": {"id": 2, "name": "A"}, "score": {"fullTime": {"home": None, "away": None}}},
    {"utcDate": "2027-05-10T10:15:00Z"},
]}
B_TEAMS = {"teams": [{"id": 1, "name": "H", "tla": None, "area": {"name": "Zone", "code": "ZZZ"}},
                     {"id": 2, "name": "Estmark", "tla": "EST", "area": {"name": "Zone", "code": "ZZY"}}]}
B_STANDINGS = {"standings": [{"group": "GROUP_A", "table": [{"team": {"id": 1}}, {"team": {"id": 2}}]},
                             {"group": None, "table": [{"team": {"id": 2}}]},
                             {"group": "GROUP_B", "table": "not an array"}]}


@pytest.fixture(scope="module")
def landed(spark):
    docs = {
        f"{A_SET}/fixtures.json": json.dumps(A_FIXTURES), f"{A_SET}/teams.json": json.dumps(A_TEAMS),
        f"{A_SET}/standings.json": json.dumps(A_STANDINGS), f"{A_SET}/events.json": json.dumps(A_EVENTS),
        f"{B_SET}/matches.json": json.dumps(B_MATCHES), f"{B_SET}/teams.json": json.dumps(B_TEAMS),
        f"{B_SET}/standings.json": json.dumps(B_STANDINGS),
        "landing/api_football/broken.json": '{"response": [',
        "landing/football_data/EMPTY.JSON": "",
    }
    rows = [(p, datetime(2026, 7, 1), len(c.encode()), c) for p, c in docs.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, size bigint, content string")


def test_provider_a_matches(landed):
    got = {r["match_id"]: r for r in providers.provider_a_matches(landed).collect()}
    assert set(got) == {"API_FOOTBALL_MATCH_90417", "API_FOOTBALL_MATCH_90455", "API_FOOTBALL_MATCH_90502"}
    m = got["API_FOOTBALL_MATCH_90417"]
    assert (m["status"], m["home_score"], m["away_score"]) == ("FINISHED", 4, 3)
    assert m["winner_team_id"] == "API_FOOTBALL_TEAM_3301"
    assert (m["group_id"], m["stage"], m["stadium"]) == ("A", "GROUP_STAGE", "Arena")
    assert m["tournament_id"] == "API_FOOTBALL-9-2027" and m["position"] == 1
    m = got["API_FOOTBALL_MATCH_90455"]
    assert m["status"] == "LIVE"                      # first recognised candidate
    assert (m["home_score"], m["away_score"]) == (3, 1)  # both goals null: full time used
    assert m["away_team_id"] is None and m["stage"] == "ROUND_OF_16" and m["group_id"] is None
    m = got["API_FOOTBALL_MATCH_90502"]
    assert (m["home_score"], m["away_score"]) == (1, None)  # one null goal: no fallback
    assert m["tournament_id"] == "API_FOOTBALL-None-2027" and m["position"] == 5


def test_provider_a_teams_and_groups(landed):
    teams = {r["team_id"]: r for r in providers.provider_a_teams(landed).collect()}
    assert set(teams) == {"API_FOOTBALL_TEAM_3301", "API_FOOTBALL_TEAM_4478"}
    assert teams["API_FOOTBALL_TEAM_3301"]["is_host"] is True
    assert teams["API_FOOTBALL_TEAM_3301"]["group_id"] == "Group A"
    # The later null group does not erase the earlier one.
    assert teams["API_FOOTBALL_TEAM_4478"]["group_id"] == "Group A"
    assert teams["API_FOOTBALL_TEAM_4478"]["position"] == 4


def test_provider_a_events(landed):
    got = providers.provider_a_events(landed).orderBy("event_id").collect()
    ids = [r["event_id"] for r in got]
    # Unmapped (Var) and fixture-less rows are dropped; survivors are numbered 1..n.
    assert ids == ["API_FOOTBALL_EVENT_1_1", "API_FOOTBALL_EVENT_40_2", "API_FOOTBALL_EVENT_5_3"]
    by = {r["event_id"]: r for r in got}
    assert by["API_FOOTBALL_EVENT_40_2"]["event_type"] == "SUBSTITUTION"
    assert by["API_FOOTBALL_EVENT_40_2"]["related_player_id"] == "API_FOOTBALL_PLAYER_7"
    assert by["API_FOOTBALL_EVENT_5_3"]["event_type"] == "RED_CARD"
    assert by["API_FOOTBALL_EVENT_1_1"]["event_detail"] == "Normal Goal"


def test_provider_b(landed):
    matches = providers.provider_b_matches(landed).collect()
    assert len(matches) == 1
    m = matches[0]
    assert (m["match_id"], m["status"], m["group_id"]) == ("FOOTBALL_DATA_MATCH_6120", "SCHEDULED", "GROUP_A")
    assert m["home_score"] is None and m["tournament_id"] == "FOOTBALL_DATA-7-2027"
    teams = {r["team_id"]: r for r in providers.provider_b_teams(landed).collect()}
    assert teams["FOOTBALL_DATA_TEAM_1"]["country_code"] == "ZZZ"     # tla missing: area code
    assert teams["FOOTBALL_DATA_TEAM_2"]["group_id"] == "GROUP_A"     # later null group ignored
    assert teams["FOOTBALL_DATA_TEAM_2"]["is_host"] is True


def test_catalogue_and_audit(landed):
    cat = {r["path"]: r for r in landing.raw_payloads(landed).collect()}
    assert cat["landing/api_football/broken.json"]["parses"] is False
    assert cat["landing/football_data/EMPTY.JSON"]["parses"] is False
    assert cat[f"{A_SET}/teams.json"]["top_level"] == "object"
    assert cat[f"{A_SET}/teams.json"]["document_set"] == "league_9_season_2027"
    assert cat["landing/api_football/broken.json"]["document_set"] is None
    audit = {r["source_name"]: r for r in providers.normalization_audit(landed).collect()}
    a = audit["api_football"]
    assert (a["documents"], a["unparsed_documents"], a["teams"], a["matches"], a["match_events"]) == (5, 1, 2, 3, 3)
    # teams: scalar + missing id; fixtures: scalar + null id; events: null fixture.
    assert a["rejected_rows"] == 5
    b = audit["football_data"]
    assert (b["documents"], b["unparsed_documents"], b["matches"], b["rejected_rows"]) == (4, 1, 1, 1)
    assert {r["status"] for r in audit.values()} == {"completed"}


def test_nested_elements_keep_siblings(landed):
    el = landing.nested_elements(landed).where(f"path = '{A_SET}/teams.json'").orderBy("position").collect()
    assert [r["element_kind"] for r in el] == ["object", "string", "object", "object"]


def test_schedule_teams_errors_are_reported(spark, caplog):
    # Made-up schedule documents: one array, one object of the wrong shape.
    rows = [("landing/schedule/e_1/teams.json", datetime(2026, 7, 1), 10, '[{"name": "A", "fifa_code": 7}, 3]'),
            ("landing/schedule/e_2/teams.json", datetime(2026, 7, 1), 10, '{"teams": "not an array"}')]
    landed = spark.createDataFrame(rows, "path string, modified_at timestamp, size bigint, content string")
    recs = landing.schedule_team_records(landed).collect()
    assert [(r["path"], r["position"], r["name"], r["fifa_code"]) for r in recs] == \
        [("landing/schedule/e_1/teams.json", 1, "A", "7")]
    with caplog.at_level("ERROR"):
        assert landing.report_schedule_team_errors(landed) == 1
    assert "landing/schedule/e_2/teams.json" in caplog.text
