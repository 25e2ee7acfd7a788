"""Parameterised read queries behind the API and the dashboard.

Filters compare both sides after :func:`canonical_int_like`, so 2006, '2006'
and 2006.0 select the same rows. On integer columns the literal is turned
into an integer in Python, which keeps the predicate a plain equality that
Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from matchday.functions import text

_INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def canonical_int_like_value(value: Any) -> str | None:
    """Python twin of :func:`text.canonical_int_like` for filter literals."""
    if value is None:
        return None
    s = str(value).strip()
    if s == "":
        return None
    if whole := re.fullmatch(text.WHOLE_TEXT, s):
        digits = (whole[1] or "") + whole[2]
        return "0" if digits == "-0" else digits
    f = float(s) if re.fullmatch(text.DECIMAL_TEXT, s) else float("nan")
    # As in the column version, a number of more than 38 digits stays as it is.
    return str(int(Decimal(s))) if f.is_integer() and abs(f) < 1e38 and ("e" in s.lower() or f == 0) else s


def equals_canonical(df: DataFrame, column: str, value: Any) -> Column:
    target = canonical_int_like_value(value)
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.BooleanType):
        return F.col(column) == F.lit({"true": True, "false": False}.get(str(value).strip().lower()))
    if isinstance(dtype, _INTEGRAL):
        try:
            return F.col(column) == F.lit(int(target))
        except (TypeError, ValueError):
            return F.lit(False)
    return text.canonical_int_like(F.col(column)) == F.lit(target)


def dynamic_filter(df: DataFrame, filters: Mapping[str, Any] | None) -> DataFrame:
    """AND of equalities; null values and unknown columns are ignored."""
    for column, value in (filters or {}).items():
        if value is None or column not in df.columns:
            continue
        df = df.where(equals_canonical(df, column, value))
    return df


def _either_team(df: DataFrame, team_id: Any) -> DataFrame:
    if team_id is None:
        return df
    return df.where(equals_canonical(df, "home_team_id", team_id)
                    | equals_canonical(df, "away_team_id", team_id))


def _all_means_any(value: Any) -> Any:
    return None if value == "All" else value


def tournament_catalog(fact_match: DataFrame) -> DataFrame:
    keys = ["tournament_id", "competition_name", "competition_year", "source_name"]
    per = fact_match.groupBy(*keys).agg(
        F.count_distinct("match_id").alias("match_count"),
        F.count_if(text.is_finished_status(F.col("status"), stripped=False)).alias("finished_match_count"),
        F.min("match_date").alias("first_match_date"),
        F.max("match_date").alias("last_match_date"))
    groups = (fact_match.groupBy(F.col("tournament_id").alias("_t"), F.col("competition_year").alias("_y"))
              .agg(F.count_distinct("group_id").alias("groups_present")))
    cond = F.col("tournament_id").eqNullSafe(F.col("_t")) & F.col("competition_year").eqNullSafe(F.col("_y"))
    out = per.join(groups, cond, "left").select(
        *keys, F.col("match_count").cast("bigint"), F.col("finished_match_count").cast("bigint"),
        "first_match_date", "last_match_date",
        F.coalesce(F.col("groups_present"), F.lit(0)).cast("bigint").alias("groups_present"))
    return out.orderBy(F.col("competition_year").desc_nulls_last(), F.col("tournament_id").asc_nulls_last())


def standings_query(mart: DataFrame, tournament_id=None, competition_year=None, group_id=None,
                    team_id=None) -> DataFrame:
    df = dynamic_filter(mart, {"tournament_id": tournament_id, "competition_year": competition_year,
                               "group_id": group_id, "team_id": team_id})
    return df.orderBy(F.col("competition_year").desc_nulls_last(), F.col("tournament_id").asc_nulls_last(),
                      F.col("group_id").asc_nulls_last(), F.col("rank_in_group").asc_nulls_last())


def matches_query(center: DataFrame, tournament_id=None, competition_year=None, group_id=None,
                  status=None, source_name=None, team_id=None) -> DataFrame:
    df = dynamic_filter(center, {"tournament_id": tournament_id, "competition_year": competition_year,
                                 "group_id": group_id, "status": status, "source_name": source_name})
    df = _either_team(df, team_id)
    return df.orderBy(F.col("competition_year").desc_nulls_last(), F.col("match_date").asc_nulls_last(),
                      F.col("match_id").asc_nulls_last())


def match_detail(center: DataFrame, match_id: str) -> DataFrame:
    return center.where(F.col("match_id") == F.lit(match_id))


def team_profile(dim_team: DataFrame, performance: DataFrame, fact_match: DataFrame,
                 team_id: str | None = None) -> DataFrame:
    """A team's dimension row with its performances, latest first, and its number of matches.

    Without ``team_id`` it gives every team. A team without performances has
    one row; one that is not in ``dim_team`` has none.
    """
    teams = dim_team.select("team_id", "team_name", "country_code", "confederation", "group_id", "is_host",
                            "source_name", "source_entity_id").where("team_id is not null")
    if team_id is not None:
        teams = teams.where(F.col("team_id") == F.lit(team_id))
    # Each side of a match once, so a team that meets itself counts the match once.
    sides = fact_match.select("match_id", F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"))
    matches = sides.groupBy("team_id").agg(F.count_distinct("match_id").alias("match_count"))
    latest = Window.partitionBy("team_id").orderBy(
        F.col("competition_year").desc_nulls_last(), F.col("points").desc_nulls_last(),
        F.col("goal_difference").desc_nulls_last(), F.col("tournament_id").asc_nulls_last())
    numbered = performance.select(
        "team_id", F.row_number().over(latest).cast("int").alias("performance_no"), "tournament_id", "competition_year",
        "groups_played", "matches_played", "wins", "draws", "losses", "goals_for", "goals_against", "goal_difference",
        "points", "best_rank_in_group")
    return (teams.join(matches, "team_id", "left")
            .select(*teams.columns, F.coalesce("match_count", F.lit(0)).alias("match_count"))
            .join(numbered, "team_id", "left"))


def teams_query(performance: DataFrame, dim_team: DataFrame, tournament_id=None, competition_year=None,
                team_id=None) -> DataFrame:
    df = dynamic_filter(performance, {"tournament_id": tournament_id, "competition_year": competition_year,
                                      "team_id": team_id})
    dim = dim_team.select(F.col("team_id").alias("_tid"), F.col("team_name").alias("_tname"),
                          "confederation", "country_code", "source_name")
    cond = (F.col("team_id") == F.col("_tid")) & F.col("team_name").eqNullSafe(F.col("_tname"))
    joined = df.join(dim, cond, "left").drop("_tid", "_tname")
    return joined.orderBy(F.col("competition_year").desc_nulls_last(), F.col("points").desc_nulls_last(),
                          F.col("goal_difference").desc_nulls_last(), F.col("team_name").asc_nulls_last())


def tournament_kpis(center: DataFrame, standings: DataFrame, failed_checks: int) -> DataFrame:
    keys = ["tournament_id", "competition_year"]
    m = center.groupBy(*keys).agg(F.count_distinct("match_id").alias("matches"))
    s = standings.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count_distinct("group_id").alias("groups"), F.count_distinct("team_id").alias("ranked_teams"))
    cond = (F.col("tournament_id").eqNullSafe(F.col("_tournament_id"))
            & F.col("competition_year").eqNullSafe(F.col("_competition_year")))
    j = m.join(s, cond, "full_outer")
    return j.select(
        F.coalesce("tournament_id", "_tournament_id").alias("tournament_id"),
        F.coalesce("competition_year", "_competition_year").alias("competition_year"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("matches", "groups", "ranked_teams")],
        F.lit(failed_checks).cast("bigint").alias("failed_checks"))


def matches_by_status(center: DataFrame, tournament_id=None, competition_year=None) -> DataFrame:
    df = dynamic_filter(center, {"tournament_id": tournament_id, "competition_year": competition_year})
    return (df.groupBy("status").agg(F.count_distinct("match_id").cast("bigint").alias("match_count"))
            .orderBy(F.col("match_count").desc(), F.col("status").asc_nulls_last()))


def standings_board(standings: DataFrame, tournament_id=None, competition_year=None, group_id=None) -> DataFrame:
    df = dynamic_filter(standings, {"tournament_id": tournament_id, "competition_year": competition_year,
                                    "group_id": _all_means_any(group_id)})
    return df.orderBy(F.col("group_id").asc_nulls_last(), F.col("rank_in_group").asc_nulls_last(),
                      F.col("team_name").asc_nulls_last())


def fixture_list(center: DataFrame, tournament_id=None, competition_year=None, group_id=None,
                 team_id=None) -> DataFrame:
    df = dynamic_filter(center, {"tournament_id": tournament_id, "competition_year": competition_year,
                                 "group_id": _all_means_any(group_id)})
    df = _either_team(df, _all_means_any(team_id))
    return df.orderBy(F.col("match_date").asc_nulls_last(), F.col("match_id").asc_nulls_last())


def team_leaderboard(performance: DataFrame, tournament_id=None, competition_year=None, team_id=None) -> DataFrame:
    df = dynamic_filter(performance, {"tournament_id": tournament_id, "competition_year": competition_year,
                                      "team_id": _all_means_any(team_id)})
    return df.orderBy(F.col("points").desc_nulls_last(), F.col("goal_difference").desc_nulls_last(),
                      F.col("team_name").asc_nulls_last())


def tournament_options(standings: DataFrame) -> DataFrame:
    pairs = (standings.where(F.col("tournament_id").isNotNull())
             .select("competition_year", "tournament_id").distinct())
    label = F.concat(F.coalesce(text.canonical_int_like(F.col("competition_year")), F.lit("")),
                     F.lit(" | "), F.col("tournament_id"))
    parts = F.split(F.col("label"), r" \| ", 2)
    left = parts.getItem(0)
    return (pairs.withColumn("label", label)
            .select("label", F.col("competition_year").cast("int"), "tournament_id",
                    F.when(left != "", text.canonical_int_like(left).try_cast("int")).alias("parsed_year"),
                    parts.getItem(1).alias("parsed_tournament_id"))
            .orderBy(F.col("competition_year").desc_nulls_last(), F.col("tournament_id").asc_nulls_last()))


def facet_values(df: DataFrame, column: str) -> DataFrame:
    c = F.col(column)
    rendered = c.cast("string") if not isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType)) \
        else text.canonical_int_like(c)
    return (df.where(c.isNotNull()).select(rendered.alias("value")).distinct()
            .orderBy(F.col("value").asc()))
