"""Ledger, head-to-head ranking, team crosswalk and sketch-based counts."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matchday import jobs
from matchday.plans import analysis, crosswalk, ledger, providers
from matchday.plans.layers import Layers
from matchday.sources import landing


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return Layers.from_folder(spark, str(data_dir / "sf0.01"), materialise="all")


def test_ledger_counts(layers):
    raw = layers.raw
    rows = {r["source_name"]: r for r in ledger.source_ingestion_ledger(raw).collect()}
    assert rows["sample_teams"]["record_count"] == raw.feed_teams.count()
    assert rows["sample_match_events"]["record_count"] == raw.feed_incidents.count()
    history = raw.history_teams.count() + raw.history_players.count() + raw.history_matches.count()
    assert rows["history"]["record_count"] == history
    files = landing.file_inventory(raw.landed_files).count()
    assert rows["openfootball"]["detail"] == f"{files} files discovered"
    landed = raw.landed_files
    produced = (providers.standard_teams(landed).count() + providers.standard_matches(landed).count()
                + providers.standard_events(landed).count())
    assert (rows["api_football_normalization"]["record_count"]
            + rows["football_data_normalization"]["record_count"]) == produced
    assert {r["status"] for r in rows.values()} == {"completed"}


def test_ledger_from_log_matches_probe(layers):
    probe = {r["source_name"]: (r["status"], r["record_count"], r["detail"])
             for r in ledger.source_ingestion_ledger(layers.raw).collect()}
    fast = ledger.raw_stages(layers.raw).unionByName(ledger.log_stages(layers.raw, layers.event_log))
    assert {r["source_name"]: (r["status"], r["record_count"], r["detail"]) for r in fast.collect()} == probe


def test_approx_contribution_within_five_percent(layers):
    exact = {r["source_name"]: r for r in layers.source_contribution.collect()}
    approx = {r["source_name"]: r for r in analysis.approx_source_contribution(
        layers.event_log, layers.dim_team, layers.fact_match, layers.fact_match_event).collect()}
    assert set(exact) == set(approx)
    for source, e in exact.items():
        a = approx[source]
        for c in ("teams_count", "matches_count", "match_events_count", "event_log_count"):
            if e[c] == 0:
                assert a[c] == 0
            else:
                assert abs(a[c] - e[c]) <= 0.05 * e[c], (source, c)
        for c in ("finished_matches_count", "scheduled_matches_count", "live_matches_count"):
            assert a[c] == e[c]


def test_crosswalk_one_row_per_team(layers):
    cw = crosswalk.team_crosswalk(layers.dim_team, crosswalk.registrations(layers.raw))
    assert cw.count() == layers.dim_team.count()
    assert cw.select("source_name", "source_team_id").distinct().count() == cw.count()
    by_method = {r["match_method"]: r["n"] for r in cw.groupBy("match_method").agg(F.count("*").alias("n")).collect()}
    assert by_method.get("code", 0) > 0
    # History ids map to their codes.
    hist = {r["team_id"]: r["team_code"] for r in layers.raw.history_teams.collect()}
    for r in cw.where(F.col("source_name") == "history").collect():
        code = (hist.get(r["source_team_id"]) or "").strip().upper()
        if r["match_method"] == "code" and code:
            assert r["canonical_team_id"] == code


def test_head_to_head_keeps_rows_and_orders_ties(layers):
    h2h = analysis.head_to_head_standings(layers.fact_match, layers.dim_team, jobs._final_incidents(layers.raw))
    base = layers.group_standings
    assert h2h.count() == base.count()
    groups = defaultdict(list)
    for r in h2h.collect():
        groups[(r["tournament_id"], r["competition_year"], r["group_id"])].append(r)
    for rows in groups.values():
        assert sorted(r["rank_in_group"] for r in rows) == list(range(1, len(rows) + 1))
        ordered = sorted(rows, key=lambda r: r["rank_in_group"])
        keys = [(-r["points"], -r["goal_difference"], -r["goals_for"], -r["h2h_points"],
                 -r["h2h_goal_difference"], -r["h2h_goals_for"], -r["fair_play_points"]) for r in ordered]
        assert keys == sorted(keys)
