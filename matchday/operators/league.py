"""League tables from match results.

The table is computed in one aggregation: every group match is unpivoted
into two rows (one per side) and summed per (group, team) with the
finished flag as a condition, which keeps teams that have not played yet.
The ranking is a window over the *aggregated* table, whose groups hold a
handful of teams, never over raw match rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.settings import PointsRules

TALLY_COLUMNS = ["matches_played", "wins", "draws", "losses", "goals_for", "goals_against",
                 "goal_difference", "points"]


def sides(matches: DataFrame, keys: Sequence[str], finished: Column) -> DataFrame:
    """Two rows per match: (keys, team, goals for, goals against, finished)."""
    side = F.explode(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_score").alias("gf"),
                 F.col("away_score").alias("ga")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_score").alias("gf"),
                 F.col("home_score").alias("ga")),
    )).alias("s")
    return matches.select(*keys, finished.alias("played"), side).select(
        *keys, "played", F.col("s.team_id").alias("team_id"),
        F.col("s.gf").cast("bigint").alias("gf"), F.col("s.ga").cast("bigint").alias("ga"))


def tally(side_rows: DataFrame, keys: Sequence[str], rules: PointsRules) -> DataFrame:
    played = F.col("played")
    win = played & (F.col("gf") > F.col("ga"))
    draw = played & (F.col("gf") == F.col("ga"))
    loss = played & (F.col("gf") < F.col("ga"))
    agg = side_rows.groupBy(*keys, "team_id").agg(
        F.count_if(played).alias("matches_played"),
        F.count_if(win).alias("wins"),
        F.count_if(draw).alias("draws"),
        F.count_if(loss).alias("losses"),
        F.coalesce(F.sum(F.when(played, F.col("gf"))), F.lit(0)).alias("goals_for"),
        F.coalesce(F.sum(F.when(played, F.col("ga"))), F.lit(0)).alias("goals_against"),
    )
    return (agg
            .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
            .withColumn("points", F.col("wins") * rules.win + F.col("draws") * rules.draw
                        + F.col("losses") * rules.loss))


def rank(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """rank_in_group 1..n: points, difference, goals for (desc), name, id."""
    w = Window.partitionBy(*keys).orderBy(
        F.col("points").desc_nulls_last(), F.col("goal_difference").desc_nulls_last(),
        F.col("goals_for").desc_nulls_last(), F.col("team_name").asc_nulls_last(),
        F.col("team_id").asc_nulls_last())
    return table.withColumn("rank_in_group", F.row_number().over(w).cast("int"))
