"""The survivorship, fold and league-table plans against plain-Python
versions of the same rules, over the event log of the smallest tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from matchday import settings
from matchday.plans.layers import Layers

STAGE = {"MATCH_SCHEDULED": 0, "MATCH_STARTED": 1, "MATCH_FINISHED": 2}
MATCH_FIELDS = ["tournament_id", "competition_name", "competition_year", "home_team_id", "away_team_id",
                "home_team_name", "away_team_name", "stadium", "host_city", "stage", "group_id", "match_date",
                "home_score", "away_score", "winner_team_id", "source_entity_id"]


def prio(source):
    return settings.SOURCE_PRIORITY.get(source, settings.UNKNOWN_SOURCE_PRIORITY)


def latest_first(ts):
    # Sort key: non-null before null, then descending byte order.
    return (ts is None, [-b for b in ts.encode()] + [1] if ts is not None else [])


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return Layers.from_folder(spark, str(data_dir / "sf0.001"), materialise=True)


@pytest.fixture(scope="module")
def log_rows(layers):
    return [r.asDict() for r in layers.event_log.collect()]


def test_fact_match_fold(layers, log_rows):
    groups = defaultdict(list)
    for r in log_rows:
        if r["event_type"] in STAGE:
            p = json.loads(r["payload_json"])
            groups[p.get("match_id")].append((r, p))
    expected = {}
    for mid, evs in groups.items():
        evs.sort(key=lambda e: (prio(e[0]["source_name"]), -STAGE[e[0]["event_type"]],
                                latest_first(e[0]["source_timestamp"]), e[0]["event_id"]))
        row = {c: next((p.get(c) for _, p in evs if p.get(c) is not None), None) for c in MATCH_FIELDS}
        top = max(STAGE[e["event_type"]] for e, _ in evs)
        status = evs[0][1].get("status")
        first_status = "SCHEDULED" if status is None else status
        row["status"] = "FINISHED" if top == 2 else "LIVE" if top == 1 else first_status
        row["source_name"] = evs[0][0]["source_name"]
        expected[mid] = row
    got = {r["match_id"]: r.asDict() for r in layers.fact_match.collect()}
    assert set(got) == set(expected)
    for mid, row in expected.items():
        for c, v in row.items():
            assert got[mid][c] == v, (mid, c)


def test_dim_team_whole_row(layers, log_rows):
    best = {}
    for r in log_rows:
        if r["event_type"] != "TEAM_REGISTERED":
            continue
        p = json.loads(r["payload_json"])
        key = (prio(r["source_name"]), latest_first(r["source_timestamp"]), r["payload_json"])
        tid = p.get("team_id")
        if tid not in best or key < best[tid][0]:
            best[tid] = (key, p, r["source_name"])
    got = {r["team_id"]: r.asDict() for r in layers.dim_team.collect()}
    assert set(got) == set(best)
    for tid, (_, p, source) in best.items():
        g = got[tid]
        assert g["team_name"] == p.get("team_name") and g["group_id"] == p.get("group_id")
        assert g["is_host"] == bool(p.get("is_host")) and g["source_name"] == source


def test_group_standings(layers):
    fm = [r.asDict() for r in layers.fact_match.collect()]
    names = {r["team_id"]: r["team_name"] for r in layers.dim_team.collect()}
    bad = {"", "none", "nan", "null", "n/a", "not applicable"}
    gm = [m for m in fm if all(m[c] is not None for c in ("tournament_id", "competition_year", "group_id",
                                                          "home_team_id", "away_team_id"))
          and m["group_id"].strip().lower() not in bad]
    tallies = defaultdict(lambda: Counter())
    active = set()
    for m in gm:
        key = (m["tournament_id"], m["competition_year"], m["group_id"])
        done = (m["status"] or "").strip().upper() in settings.FINISHED_EQUIVALENT and \
            m["home_score"] is not None and m["away_score"] is not None
        for team, gf, ga in ((m["home_team_id"], m["home_score"], m["away_score"]),
                             (m["away_team_id"], m["away_score"], m["home_score"])):
            t = tallies[key + (team,)]
            t["seen"] += 1
            if done:
                active.add(key)
                t["mp"] += 1
                t["w"] += gf > ga
                t["d"] += gf == ga
                t["l"] += gf < ga
                t["gf"] += gf
                t["ga"] += ga
    expected = {}
    for k, t in tallies.items():
        if k[:3] not in active:
            continue
        name = names[k[3]] if k[3] in names else k[3]
        expected[k] = (name, t["mp"], t["w"], t["d"], t["l"], t["gf"], t["ga"], t["gf"] - t["ga"],
                       3 * t["w"] + t["d"])
    got = {(r["tournament_id"], r["competition_year"], r["group_id"], r["team_id"]): r
           for r in layers.group_standings.collect()}
    assert set(got) == set(expected)
    for k, exp in expected.items():
        r = got[k]
        assert (r["team_name"], r["matches_played"], r["wins"], r["draws"], r["losses"], r["goals_for"],
                r["goals_against"], r["goal_difference"], r["points"]) == exp, k
    # Ranks are 1..n per group in the documented order.
    by_group = defaultdict(list)
    for k, r in got.items():
        by_group[k[:3]].append(r)
    for rows in by_group.values():
        order = sorted(rows, key=lambda r: (-r["points"], -r["goal_difference"], -r["goals_for"],
                                            (r["team_name"] is None, r["team_name"] or ""), r["team_id"]))
        assert [r["rank_in_group"] for r in order] == list(range(1, len(rows) + 1))


def test_dim_player_candidates_and_order(layers, log_rows):
    six = {"MATCH_STARTED", "GOAL_SCORED", "YELLOW_CARD", "RED_CARD", "SUBSTITUTION", "MATCH_FINISHED"}
    best = {}

    def offer(pid, role, r, row):
        key = (prio(r["source_name"]), role, latest_first(r["source_timestamp"]), r["event_id"],
               (row["team_id"] is None, row["team_id"] or ""))
        if pid not in best or key < best[pid][0]:
            best[pid] = (key, row)

    for r in log_rows:
        p = json.loads(r["payload_json"])
        if r["event_type"] == "PLAYER_REGISTERED":
            row = {c: p.get(c) for c in ("player_name", "team_id", "position", "shirt_number", "birth_date", "club")}
            row.update(source_name=r["source_name"], source_entity_id=p.get("source_entity_id"))
            offer(p.get("player_id"), 0, r, row)
        elif r["event_type"] in six:
            for role, pid_key, name in ((1, "player_id", p.get("player_name")),
                                        (2, "related_player_id", p.get("related_player_name"))):
                pid = p.get(pid_key)
                if pid is None or pid.strip() == "":
                    continue
                if role == 2 and name is None:
                    name = pid
                row = {"player_name": name, "team_id": p.get("team_id"), "position": None, "shirt_number": None,
                       "birth_date": None, "club": None, "source_name": r["source_name"],
                       "source_entity_id": p.get("source_entity_id")}
                offer(pid, role, r, row)
    got = {r["player_id"]: r.asDict() for r in layers.dim_player.collect()}
    assert set(got) == set(best)
    for pid, (_, row) in best.items():
        for c, v in row.items():
            assert got[pid][c] == v, (pid, c)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scoped_logs_give_the_same_tables(spark, data_dir, scale):
    folder = data_dir / scale
    if not folder.exists():
        folder = data_dir.parent / scale
    whole = Layers.from_folder(spark, str(folder), materialise="log")
    scoped = Layers.from_folder(spark, str(folder), materialise="scoped")
    for name in ("dim_team", "dim_player", "fact_match", "fact_match_event", "group_standings"):
        a = Counter(tuple(r) for r in getattr(whole, name).collect())
        b = Counter(tuple(r) for r in getattr(scoped, name).collect())
        assert a == b, name
