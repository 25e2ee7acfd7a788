"""Tournament state: group matches, group tables and qualification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import settings
from matchday.functions import text
from matchday.operators import league

GROUP_KEY = ["tournament_id", "competition_year", "group_id"]

STANDINGS_SCHEMA = T.StructType([
    T.StructField("tournament_id", T.StringType()),
    T.StructField("competition_year", T.IntegerType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("team_name", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in league.TALLY_COLUMNS],
    T.StructField("rank_in_group", T.IntegerType()),
])
STANDINGS_COLUMNS = [f.name for f in STANDINGS_SCHEMA.fields]


def group_matches(fact_match: DataFrame) -> DataFrame:
    """Matches of a meaningful group of a known tournament and year, both teams known."""
    known = F.lit(True)
    for c in (*GROUP_KEY, "home_team_id", "away_team_id"):
        known = known & F.col(c).isNotNull()
    return fact_match.where(known & text.meaningful_group(F.col("group_id")))


def _finished(df: DataFrame) -> F.Column:
    return (text.is_finished_status(F.col("status"))
            & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def finished_group_matches(fact_match: DataFrame) -> DataFrame:
    gm = group_matches(fact_match)
    return gm.where(_finished(gm))


def display_names(teams: DataFrame, dim_team: DataFrame) -> DataFrame:
    """team_name from dim_team when the team is there (even if null), else the id."""
    names = dim_team.select(F.col("team_id").alias("_tid"), F.col("team_name").alias("_tname"),
                            F.lit(True).alias("_known"))
    joined = teams.join(names, F.col("team_id") == F.col("_tid"), "left")
    return joined.withColumn("team_name", F.when(F.col("_known"), F.col("_tname")).otherwise(F.col("team_id"))) \
        .drop("_tid", "_tname", "_known")


def _side_table(fact_match: DataFrame, rules: settings.PointsRules) -> DataFrame:
    """Per (group, team) tallies over all group matches of active groups.

    A group is active when at least one of its matches is finished, which is
    the same as a positive total of matches played in the group; that test is
    folded into the same aggregation instead of a second join.
    """
    gm = group_matches(fact_match)
    rows = league.sides(gm, GROUP_KEY, _finished(gm))
    return league.tally(rows, GROUP_KEY, rules)


def group_participants(fact_match: DataFrame, dim_team: DataFrame) -> DataFrame:
    gm = group_matches(fact_match)
    active = finished_group_matches(fact_match).select(*GROUP_KEY).distinct()
    teams = (league.sides(gm, GROUP_KEY, F.lit(True)).select(*GROUP_KEY, "team_id").distinct()
             .join(active, GROUP_KEY, "left_semi"))
    return display_names(teams, dim_team).select(*GROUP_KEY, "team_id", "team_name")


def group_standings(fact_match: DataFrame, dim_team: DataFrame,
                    rules: settings.PointsRules = settings.PointsRules()) -> DataFrame:
    """Each active group's table, every participant ranked."""
    table = _side_table(fact_match, rules)
    named = display_names(table, dim_team)
    # Both windows partition by the group key, so they share one shuffle.
    in_group = Window.partitionBy(*GROUP_KEY)
    active = (named.withColumn("_group_played", F.sum("matches_played").over(in_group))
              .where(F.col("_group_played") > 0).drop("_group_played"))
    ranked = league.rank(active, GROUP_KEY)
    return ranked.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STANDINGS_SCHEMA.fields])


def match_day(written: F.Column) -> F.Column:
    """The date a text begins with, YYYY-MM-DD or dd/mm/yyyy; null for other text and impossible dates."""
    start = text.strip(written)
    found = [F.try_to_timestamp(F.regexp_extract(start, pattern, 0), F.lit(form))
             for pattern, form in ((r"^\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"), (r"^\d{2}/\d{2}/\d{4}", "dd/MM/yyyy"))]
    return F.coalesce(*found).cast("date")


def standings_history(fact_match: DataFrame, dim_team: DataFrame,
                      rules: settings.PointsRules = settings.PointsRules()) -> DataFrame:
    """Each active group's table after every day on which it finished a match.

    A day's results are tallied first and then summed up to each day, so the
    running sums go over one row per team and day. Matches without a readable
    date come after all others, under a null day.
    """
    daily = [*GROUP_KEY, "match_day"]
    finished = finished_group_matches(fact_match).withColumn("match_day", match_day(F.col("match_date")))
    played = league.sides(finished, daily, F.lit(True))
    # Teams that don't play on a day stay in its table.
    idle = (finished.select(*daily).distinct()
            .join(group_participants(fact_match, dim_team).select(*GROUP_KEY, "team_id"), GROUP_KEY)
            .select(*daily, F.lit(False).alias("played"), "team_id",
                    F.lit(None).cast("bigint").alias("gf"), F.lit(None).cast("bigint").alias("ga")))
    so_far = (Window.partitionBy(*GROUP_KEY, "team_id").orderBy(F.col("match_day").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    table = league.tally(played.unionByName(idle), daily, rules).select(
        *daily, "team_id", *[F.sum(c).over(so_far).alias(c) for c in league.TALLY_COLUMNS])
    return league.rank(display_names(table, dim_team), daily).select(
        *daily, "team_id", "team_name", *league.TALLY_COLUMNS, "rank_in_group")


def qualification_status(standings: DataFrame, places: int = 2) -> DataFrame:
    status = F.when(F.col("rank_in_group") <= places, F.lit("QUALIFIED")).otherwise(F.lit("IN_CONTENTION"))
    return standings.select(*GROUP_KEY, "team_id", "team_name", status.alias("qualification_status"))
