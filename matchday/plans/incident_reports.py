"""Reports over match incidents: fair play, players, and scores against goals.

They count each incident once, in its latest version. Incidents are summed per
match before any join, so a match with very many of them is a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import text
from matchday.operators import league
from matchday.plans import standings as st

_FIELDS = ["match_id", "event_type", "team_id", "player_id", "related_player_id", "event_detail"]


def final_incidents(feed: DataFrame, provider: DataFrame) -> DataFrame:
    """The latest versions of the flat feed's incidents and the provider's incidents."""
    return feed.select(*_FIELDS).unionByName(provider.select(*_FIELDS))


def fair_play_table(incidents: DataFrame, fact_match: DataFrame, dim_team: DataFrame,
                    yellow: int = -1, red: int = -4) -> DataFrame:
    """Cards and fair-play points of every team of each group that has a card.

    A card counts when its match belongs to the group and its team plays in
    the group. ``yellow`` and ``red`` are the points for one card.
    """
    key = st.GROUP_KEY
    matches = st.group_matches(fact_match)
    teams = league.sides(matches, key, F.lit(True)).select(*key, "team_id").distinct()
    per_match = incidents.where(F.col("event_type").isin("YELLOW_CARD", "RED_CARD")).groupBy("match_id", "team_id").agg(
        F.count_if(F.col("event_type") == "YELLOW_CARD").alias("yellow_cards"),
        F.count_if(F.col("event_type") == "RED_CARD").alias("red_cards"))
    cards = (per_match.join(matches.select("match_id", *key), "match_id").join(teams, [*key, "team_id"], "left_semi")
             .groupBy(*key, "team_id").agg(F.sum("yellow_cards").alias("yellow_cards"), F.sum("red_cards").alias("red_cards")))
    # One pass over the cards: a group counts when any of its teams has a row of cards.
    in_group = F.count("yellow_cards").over(Window.partitionBy(*key))
    table = (teams.join(cards, [*key, "team_id"], "left").withColumn("_carded", in_group).where("_carded > 0").drop("_carded")
             .fillna(0, subset=["yellow_cards", "red_cards"]))
    return st.display_names(table, dim_team).select(
        *key, "team_id", "team_name", "yellow_cards", "red_cards",
        (F.col("yellow_cards") * yellow + F.col("red_cards") * red).alias("fair_play_points"))


def player_performance(incidents: DataFrame, fact_match: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Goals, own goals, assists and cards of each player, per tournament and year.

    Incidents of unknown matches count under a null tournament and year. An own
    goal gives nobody an assist.
    """
    goal = F.col("event_type") == "GOAL_SCORED"
    own = F.coalesce(F.lower(text.strip(F.col("event_detail"))) == "own goal", F.lit(False))
    kind = (F.when(goal & own, "own_goals").when(goal, "goals").when(F.col("event_type") == "YELLOW_CARD", "yellow_cards")
            .when(F.col("event_type") == "RED_CARD", "red_cards"))
    roles = F.explode(F.array(
        F.struct(F.col("player_id").alias("player_id"), kind.alias("kind")),
        F.struct(F.col("related_player_id").alias("player_id"), F.when(goal & ~own, "assists").alias("kind")))).alias("r")
    counted = ("goals", "own_goals", "assists", "yellow_cards", "red_cards")
    per_match = (incidents.select("match_id", roles).select("match_id", "r.*")
                 .where(F.col("kind").isNotNull() & (text.strip(F.col("player_id")) != ""))
                 .groupBy("match_id", "player_id").agg(*[F.count_if(F.col("kind") == c).alias(c) for c in counted]))
    keys = ["tournament_id", "competition_year", "player_id"]
    totals = (per_match.join(fact_match.select("match_id", *keys[:2]), "match_id", "left")
              .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counted]))
    return totals.join(dim_player.select("player_id", "player_name", "team_id"), "player_id", "left").select(
        *keys, "player_name", "team_id", *counted)


def _same_id(c: str) -> Column:
    """An id for comparison: stripped, in lower case, null when blank."""
    return F.nullif(F.lower(text.strip(F.col(c))), F.lit(""))


def score_reconciliation(incidents: DataFrame, fact_match: DataFrame) -> DataFrame:
    """The score of each finished match against the goals among its incidents.

    A goal counts for the team it names. Matches without any incident are left
    out: their source records none.
    """
    per_team = incidents.groupBy("match_id", _same_id("team_id").alias("_team")).agg(
        F.count_if(F.col("event_type") == "GOAL_SCORED").alias("_goals"))
    score = ["match_id", "source_name", "home_team_id", "away_team_id", "home_score", "away_score"]
    finished = fact_match.where("status = 'FINISHED' and home_score is not null and away_score is not null").select(*score)
    home, away = (F.coalesce(F.col("_team") == _same_id(c), F.lit(False)) for c in ("home_team_id", "away_team_id"))

    def goals(which: Column) -> Column:
        return F.sum(F.when(which, F.col("_goals")).otherwise(0))

    counted = finished.join(per_team, "match_id").groupBy(*score).agg(
        goals(home).alias("home_goals"), goals(away).alias("away_goals"), goals(~home & ~away).alias("unassigned_goals"))
    return counted.withColumn("agrees", (F.col("home_goals") == F.col("home_score"))
                              & (F.col("away_goals") == F.col("away_score")) & (F.col("unassigned_goals") == 0))
