"""Serving marts and summary reports over the canonical and state layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.plans.canonical import FACT_MATCH_COLUMNS

SOURCE_CONTRIBUTION_COUNTS = [
    "teams_count", "matches_count", "match_events_count", "finished_matches_count",
    "scheduled_matches_count", "live_matches_count", "event_log_count",
]


def mart_group_standings(standings: DataFrame) -> DataFrame:
    return standings


def mart_match_center(fact_match: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Matches with team names filled from dim_team when the match lacks them."""
    home = dim_team.select(F.col("team_id").alias("_home_id"), F.col("team_name").alias("_home_name"))
    away = dim_team.select(F.col("team_id").alias("_away_id"), F.col("team_name").alias("_away_name"))
    joined = (fact_match
              .join(home, F.col("home_team_id") == F.col("_home_id"), "left")
              .join(away, F.col("away_team_id") == F.col("_away_id"), "left"))
    filled = {
        "home_team_name": F.coalesce(F.col("home_team_name"), F.col("_home_name")),
        "away_team_name": F.coalesce(F.col("away_team_name"), F.col("_away_name")),
    }
    return joined.select(*[filled.get(c, F.col(c)).alias(c) for c in FACT_MATCH_COLUMNS])


def mart_team_performance(standings: DataFrame) -> DataFrame:
    keys = ["tournament_id", "competition_year", "team_id", "team_name"]
    sums = ["matches_played", "wins", "draws", "losses", "goals_for", "goals_against",
            "goal_difference", "points"]
    return standings.groupBy(*keys).agg(
        F.count_distinct("group_id").alias("groups_played"),
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
        F.min("rank_in_group").cast("int").alias("best_rank_in_group"),
    )


def source_contribution(event_log: DataFrame, dim_team: DataFrame, fact_match: DataFrame,
                        fact_match_event: DataFrame) -> DataFrame:
    """Per source: distinct teams, matches, incidents and log events, and
    finished/scheduled/live match rows. One tagged union, one aggregation."""
    def tagged(df: DataFrame, table: str, id_col: str) -> DataFrame:
        status = F.col("status") if "status" in df.columns else F.lit(None).cast("string")
        return df.select("source_name", F.lit(table).alias("tbl"), F.col(id_col).alias("id"),
                         status.alias("status"))

    rows = (tagged(dim_team, "team", "team_id")
            .unionByName(tagged(fact_match, "match", "match_id"))
            .unionByName(tagged(fact_match_event, "incident", "event_id"))
            .unionByName(tagged(event_log, "log", "event_id"))
            .where(F.col("source_name").isNotNull()))
    # Deduplicate ids per (source, table) first: a plain two-step aggregation
    # with map-side combining, instead of several distinct aggregates that
    # would each replicate the rows.
    per_id = rows.groupBy("source_name", "tbl", "id").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("FINISHED", "SCHEDULED", "LIVE")])
    tbl, known = F.col("tbl"), F.col("id").isNotNull()

    def distinct_in(name: str):
        return F.count_if((tbl == name) & known)

    def matches_with(status: str):
        return F.coalesce(F.sum(F.when(tbl == "match", F.col(status))), F.lit(0))

    return per_id.groupBy("source_name").agg(
        distinct_in("team").alias("teams_count"),
        distinct_in("match").alias("matches_count"),
        distinct_in("incident").alias("match_events_count"),
        matches_with("FINISHED").alias("finished_matches_count"),
        matches_with("SCHEDULED").alias("scheduled_matches_count"),
        matches_with("LIVE").alias("live_matches_count"),
        distinct_in("log").alias("event_log_count"),
    ).select("source_name", *[F.col(c).cast("bigint").alias(c) for c in SOURCE_CONTRIBUTION_COUNTS])


def tournament_summary(standings: DataFrame) -> DataFrame:
    return standings.groupBy("tournament_id", "competition_year").agg(
        F.count(F.lit(1)).alias("standings_rows"),
        F.count_distinct("group_id").alias("groups"),
        F.count_distinct("team_id").alias("teams"),
    )
