"""Extensions over the standings and dimensions: head-to-head tie-breaks
and sketch-based contribution counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday import settings
from matchday.operators import league
from matchday.plans import incident_reports
from matchday.plans import standings as st


def head_to_head_standings(fact_match: DataFrame, dim_team: DataFrame, incidents: DataFrame) -> DataFrame:
    """Group tables where teams level on points, goal difference and goals
    for are separated by their matches against each other (points, goal
    difference, goals), then by fair-play points, then by name and id.

    A tie set is (group, points, difference, goals for). Each finished group
    match whose two sides fall in the same tie set feeds a mini-table.
    ``incidents`` holds each card once, in its latest version. Both
    lookups are equi-joins on the group key and team; no pairs of teams are
    ever enumerated.
    """
    table = st.group_standings(fact_match, dim_team)
    key = st.GROUP_KEY
    tie = table.select(*key, "team_id", F.struct("points", "goal_difference", "goals_for").alias("tie"))
    finished = st.finished_group_matches(fact_match).select(
        "match_id", *key, "home_team_id", "away_team_id", "home_score", "away_score")
    home_tie = tie.select(*key, F.col("team_id").alias("home_team_id"), F.col("tie").alias("home_tie"))
    away_tie = tie.select(*key, F.col("team_id").alias("away_team_id"), F.col("tie").alias("away_tie"))
    mutual = (finished.join(home_tie, [*key, "home_team_id"]).join(away_tie, [*key, "away_team_id"])
              .where(F.col("home_tie") == F.col("away_tie")))
    sides = league.sides(mutual, key, F.lit(True))
    mini = league.tally(sides, key, settings.PointsRules()).select(
        *key, "team_id", F.col("points").alias("h2h_points"),
        F.col("goal_difference").alias("h2h_goal_difference"), F.col("goals_for").alias("h2h_goals_for"))

    fair = incident_reports.fair_play_table(incidents, fact_match, dim_team).select(*key, "team_id", "fair_play_points")

    full = (table.join(mini, [*key, "team_id"], "left").join(fair, [*key, "team_id"], "left")
            .fillna(0, subset=["h2h_points", "h2h_goal_difference", "h2h_goals_for", "fair_play_points"]))
    w = Window.partitionBy(*key).orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(),
        F.col("h2h_points").desc(), F.col("h2h_goal_difference").desc(), F.col("h2h_goals_for").desc(),
        F.col("fair_play_points").desc(), F.col("team_name").asc_nulls_last(), F.col("team_id").asc_nulls_last())
    return full.withColumn("rank_in_group", F.row_number().over(w).cast("int")).select(
        *st.STANDINGS_COLUMNS[:-1], "h2h_points", "h2h_goal_difference", "h2h_goals_for",
        "fair_play_points", "rank_in_group")


def approx_source_contribution(event_log: DataFrame, dim_team: DataFrame, fact_match: DataFrame,
                               fact_match_event: DataFrame, rsd: float = 0.01) -> DataFrame:
    """source_contribution with HyperLogLog++ distinct counts: one pass, one
    small shuffle of sketches, no per-id deduplication."""
    def tagged(df: DataFrame, table: str, id_col: str) -> DataFrame:
        status = F.col("status") if "status" in df.columns else F.lit(None).cast("string")
        return df.select("source_name", F.lit(table).alias("tbl"), F.col(id_col).alias("id"), status.alias("status"))

    rows = (tagged(dim_team, "team", "team_id").unionByName(tagged(fact_match, "match", "match_id"))
            .unionByName(tagged(fact_match_event, "incident", "event_id"))
            .unionByName(tagged(event_log, "log", "event_id"))
            .where(F.col("source_name").isNotNull()))
    tbl = F.col("tbl")

    def approx(name: str):
        return F.approx_count_distinct(F.when(tbl == name, F.col("id")), rsd).cast("double")

    def matches_with(status: str):
        return F.count_if((tbl == "match") & (F.col("status") == status)).cast("bigint")

    out = rows.groupBy("source_name").agg(
        approx("team").alias("teams_count"), approx("match").alias("matches_count"),
        approx("incident").alias("match_events_count"), approx("log").alias("event_log_count"),
        matches_with("FINISHED").alias("finished_matches_count"),
        matches_with("SCHEDULED").alias("scheduled_matches_count"),
        matches_with("LIVE").alias("live_matches_count"))
    return out
