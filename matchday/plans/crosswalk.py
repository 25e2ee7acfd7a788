"""One identity for each real team across sources.

Sources know a team by different ids, but most registrations also carry its
three-letter code. That code is the canonical id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import text
from matchday.plans import events, providers
from matchday.sources import landing
from matchday.sources.tables import RawInputs


def _key(c: str) -> Column:
    """A text for comparison: stripped, in upper case, null when blank."""
    return F.nullif(F.upper(text.strip(F.col(c))), F.lit(""))


def registrations(raw: RawInputs) -> DataFrame:
    """What each source's team registrations say: id, name and code, ready for comparison."""
    landed = raw.landed_files
    schedule = landing.schedule_team_records(landed).select(
        F.coalesce(F.nullif("fifa_code", F.lit("")), "name").alias("team_id"), F.col("name").alias("team_name"),
        F.col("fifa_code").alias("code"))
    known = [
        raw.feed_teams.select("team_id", "team_name", F.col("team_id").alias("code")),
        raw.history_teams.select("team_id", "team_name", F.col("team_code").alias("code")),
        providers.provider_a_teams(landed).select("team_id", "team_name", F.col("country_code").alias("code")),
        providers.provider_b_codes(landed),
        schedule,
    ]
    return reduce(DataFrame.unionByName, known).select(
        _key("team_id").alias("id"), F.upper(text.clean_text("team_name")).alias("name"), _key("code").alias("code")).distinct()


def _single(rows: DataFrame, key: str, code: str) -> DataFrame:
    """The code of each key that has exactly one."""
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("code").alias(code), F.max("code").alias("_last"))
            .where(F.col(code) == F.col("_last")).drop("_last"))


def canonical_ids(teams: DataFrame, registered: DataFrame) -> DataFrame:
    """``teams`` (team_id, named: whether the id is a name) with canonical_team_id and match_method.

    The first rule that gives exactly one code decides: the id is itself a
    code; the codes registered for the id; the codes registered for the id's
    names. Other ids stay as they are.
    """
    ids = teams.select("team_id", "named").distinct().withColumn("id", _key("team_id"))
    codes = registered.where("code is not null").select(F.col("code").alias("id"), F.col("code").alias("_own")).distinct()
    names = (registered.select("id", "name").unionByName(ids.where("named").select("id", F.upper(text.clean_text("team_id")).alias("name")))
             .where("name is not null").distinct())
    by_name = names.join(registered.select("name", "code").where("code is not null").distinct(), "name")
    found = (ids.join(codes, "id", "left").join(_single(registered, "id", "_registered"), "id", "left")
             .join(_single(by_name, "id", "_named"), "id", "left"))
    by_code = F.coalesce("_own", "_registered")
    return found.select(
        "team_id", "named", F.coalesce(by_code, F.col("_named"), F.col("team_id")).alias("canonical_team_id"),
        F.when(by_code.isNotNull(), "code").when(F.col("_named").isNotNull(), "name").otherwise("unmatched").alias("match_method"))


def team_crosswalk(dim_team: DataFrame, registered: DataFrame) -> DataFrame:
    """The canonical id of every team of every source, and how it was found."""
    teams = dim_team.select("source_name", "team_id", "team_name", _is_name().alias("named"))
    found = canonical_ids(teams, registered).withColumnsRenamed({"team_id": "_id", "named": "_named"})
    return teams.join(found, F.col("team_id").eqNullSafe(F.col("_id")) & (F.col("named") == F.col("_named"))).select(
        "source_name", F.col("team_id").alias("source_team_id"), "team_name", "canonical_team_id", "match_method")


def _is_name() -> Column:
    """Schedule documents name the sides of their matches instead of giving ids."""
    return F.coalesce(F.col("source_name") == events.SCHEDULE, F.lit(False))


def canonical_matches(fact_match: DataFrame, registered: DataFrame) -> DataFrame:
    """``fact_match`` with the canonical id of both sides."""
    matches = fact_match.withColumn("named", _is_name())
    sides = matches.select("named", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).where("team_id is not null")
    found = canonical_ids(sides, registered)
    for side in ("home_team_id", "away_team_id"):
        own = found.select(F.col("team_id").alias(side), "named", F.col("canonical_team_id").alias("_canonical"))
        matches = matches.join(own, [side, "named"], "left").withColumn(side, F.col("_canonical")).drop("_canonical")
    return matches.select(*fact_match.columns)
