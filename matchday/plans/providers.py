"""Normalise landed provider documents into standard team, match and
incident records.

A *document set* is the folder that holds a file; lookups (standings groups)
only join records of the same set. Elements keep their 1-based position in
the document's array. Elements of the wrong shape, or without an id, are
dropped one by one and counted by :func:`normalization_audit`; bad input
never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday import settings
from matchday.functions import text
from matchday.functions import variant as V
from matchday.sources import landing

A, B = "api_football", "football_data"

STANDARD_TEAM_COLUMNS = [
    "team_id", "team_name", "country_code", "confederation", "group_id", "is_host",
    "source_name", "source_entity_id", "raw_source_file",
]
STANDARD_MATCH_COLUMNS = [
    "match_id", "tournament_id", "competition_name", "competition_year", "home_team_id",
    "away_team_id", "home_team_name", "away_team_name", "stadium", "host_city", "stage",
    "group_id", "match_date", "status", "home_score", "away_score", "winner_team_id",
    "source_name", "source_entity_id", "raw_source_file",
]
STANDARD_EVENT_COLUMNS = [
    "event_id", "match_id", "event_minute", "event_type", "team_id", "player_id", "player_name",
    "related_player_id", "related_player_name", "event_detail", "source_name",
    "source_entity_id", "raw_source_file",
]


def _prefixed(prefix: str, value: Column) -> Column:
    return text.namespaced(prefix, value)


def _elements(docs: DataFrame, array: Column) -> DataFrame:
    """Explode a per-document array, keeping the 1-based position."""
    exploded = docs.select("path", "document_set", "doc", F.posexplode(array).alias("pos", "e"))
    return exploded.select("*", (F.col("pos") + 1).cast("int").alias("position"))


def _none_text(c: Column) -> Column:
    return F.coalesce(c, F.lit("None"))


def _texts(df: DataFrame, node: str, paths: dict[str, str], keep: list[str]) -> DataFrame:
    """First projection: the scalar text of each path as its own column, so
    later expressions refer to small columns instead of re-reading the node."""
    return df.select(*keep, *[V.scalar_text(node, p).alias(n) for n, p in paths.items()])


def _c(name: str) -> Column:
    return text.clean_text(name)


# --------------------------------------------------------------------------
# Provider A
# --------------------------------------------------------------------------

def provider_a_group_lookup(landed: DataFrame) -> DataFrame:
    """(document_set, team_id) -> last non-null group of the set's standings."""
    docs = landing.provider_documents(landed, A, "standings")
    resp = docs.select("path", "document_set", F.posexplode(landing.elements("response")).alias("i", "r"))
    tables = resp.select("path", "document_set", "i",
                         F.posexplode(V.array_of(F.col("r"), "league.standings")).alias("j", "t"))
    rows = tables.select("path", "document_set", "i", "j",
                         F.posexplode(F.try_variant_get(F.col("t"), "$", "array<variant>")).alias("k", "row"))
    rows = rows.where(V.is_object(F.col("row"))).select(
        "document_set",
        _prefixed(settings.API_FOOTBALL_TEAM_PREFIX, V.clean(F.col("row"), "team.id")).alias("team_id"),
        V.clean(F.col("row"), "group").alias("group_id"),
        F.struct("path", "i", "j", "k").alias("doc_order"),
    ).where(F.col("team_id").isNotNull())
    return _last_group(rows)


def _last_group(rows: DataFrame) -> DataFrame:
    return rows.groupBy("document_set", "team_id").agg(
        F.max_by("group_id", F.when(F.col("group_id").isNotNull(), F.col("doc_order"))).alias("group_id"))


def _join_group(teams: DataFrame, lookup: DataFrame) -> DataFrame:
    lk = lookup.select(F.col("document_set").alias("_set"), F.col("team_id").alias("_team"),
                       F.col("group_id").alias("_group"))
    cond = F.col("document_set").eqNullSafe(F.col("_set")) & (F.col("team_id") == F.col("_team"))
    return teams.join(lk, cond, "left").withColumn("group_id", F.col("_group"))


def provider_a_teams(landed: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    docs = landing.provider_documents(landed, A, "teams")
    el = _elements(docs, landing.elements("response"))
    t = _texts(el, "e", {"t_id": "team.id", "t_name": "team.name", "t_code": "team.code",
                         "t_country": "team.country"}, ["document_set", "position", "path"])
    teams = t.select(
        "document_set", "position", F.col("path").alias("raw_source_file"),
        _c("t_id").alias("source_entity_id"), _c("t_name").alias("team_name"),
        _c("t_code").alias("country_code"), _c("t_country").alias("confederation"),
    ).where(F.col("source_entity_id").isNotNull()).withColumn(
        "team_id", _prefixed(settings.API_FOOTBALL_TEAM_PREFIX, F.col("source_entity_id")))
    joined = _join_group(teams, provider_a_group_lookup(landed))
    return joined.select(
        "team_id", "team_name", "country_code", "confederation", "group_id",
        F.coalesce(F.col("team_name").isin(*run.host_names), F.lit(False)).alias("is_host"),
        F.lit(A).alias("source_name"), "source_entity_id", "raw_source_file", "position",
    )


_A_MATCH_PATHS = {
    "t_fixture": "fixture.id", "t_league": "league.id", "t_season": "league.season",
    "t_league_name": "league.name", "t_round": "league.round",
    "t_home": "teams.home.id", "t_away": "teams.away.id",
    "t_home_name": "teams.home.name", "t_away_name": "teams.away.name",
    "t_venue": "fixture.venue.name", "t_city": "fixture.venue.city", "t_date": "fixture.date",
    "t_short": "fixture.status.short", "t_long": "fixture.status.long",
    "t_goals_h": "goals.home", "t_goals_a": "goals.away",
    "t_full_h": "score.fulltime.home", "t_full_a": "score.fulltime.away",
}


def provider_a_matches(landed: DataFrame) -> DataFrame:
    docs = landing.provider_documents(landed, A, "fixtures")
    el = _elements(docs, landing.elements("response"))
    t = _texts(el, "e", _A_MATCH_PATHS, ["position", "path"])
    c = t.select(
        "position", F.col("path").alias("raw_source_file"),
        _c("t_fixture").alias("source_entity_id"), _c("t_league").alias("league_id"),
        _c("t_season").alias("season"), _c("t_league_name").alias("competition_name"),
        text.lenient_int("t_season").alias("competition_year"),
        _c("t_round").alias("round"), _c("t_home").alias("home_key"), _c("t_away").alias("away_key"),
        _c("t_home_name").alias("home_team_name"), _c("t_away_name").alias("away_team_name"),
        _c("t_venue").alias("stadium"), _c("t_city").alias("host_city"), _c("t_date").alias("match_date"),
        text.canonical_status("t_short", "t_long").alias("status"),
        text.lenient_int("t_goals_h").alias("goals_h"), text.lenient_int("t_goals_a").alias("goals_a"),
        text.lenient_int("t_full_h").alias("full_h"), text.lenient_int("t_full_a").alias("full_a"),
    ).where(F.col("source_entity_id").isNotNull())
    use_full = F.col("goals_h").isNull() & F.col("goals_a").isNull()
    group_id, stage = text.split_round(F.col("round"))
    rows = c.select(
        "position", "raw_source_file",
        _prefixed(settings.API_FOOTBALL_MATCH_PREFIX, F.col("source_entity_id")).alias("match_id"),
        F.concat(F.lit("API_FOOTBALL-"), _none_text(F.col("league_id")), F.lit("-"),
                 _none_text(F.col("season"))).alias("tournament_id"),
        "competition_name", "competition_year",
        _prefixed(settings.API_FOOTBALL_TEAM_PREFIX, F.col("home_key")).alias("home_team_id"),
        _prefixed(settings.API_FOOTBALL_TEAM_PREFIX, F.col("away_key")).alias("away_team_id"),
        "home_team_name", "away_team_name", "stadium", "host_city",
        stage.alias("stage"), group_id.alias("group_id"), "match_date", "status",
        F.when(use_full, F.col("full_h")).otherwise(F.col("goals_h")).alias("home_score"),
        F.when(use_full, F.col("full_a")).otherwise(F.col("goals_a")).alias("away_score"),
        "source_entity_id",
    )
    return _finish_matches(rows, A)


def _finish_matches(rows: DataFrame, source: str) -> DataFrame:
    winner = text.clean_text(text.match_winner(F.col("home_score"), F.col("away_score"),
                                               F.col("home_team_id"), F.col("away_team_id")))
    return rows.select(
        "match_id", "tournament_id", "competition_name", F.col("competition_year").cast("int"),
        "home_team_id", "away_team_id", "home_team_name", "away_team_name", "stadium", "host_city",
        "stage", "group_id", "match_date", "status", F.col("home_score").cast("int"),
        F.col("away_score").cast("int"), winner.alias("winner_team_id"),
        F.lit(source).alias("source_name"), "source_entity_id", "raw_source_file", "position",
    )


def _event_type(e: Column) -> Column:
    t = F.upper(F.coalesce(V.clean(e, "type"), F.lit("")))
    d = V.clean(e, "detail")
    du = F.upper(d)
    return (F.when(t == "GOAL", F.lit("GOAL_SCORED"))
            .when((t == "CARD") & (du == "YELLOW CARD"), F.lit("YELLOW_CARD"))
            .when((t == "CARD") & (du == "RED CARD"), F.lit("RED_CARD"))
            .when(t.isin("SUBST", "SUBSTITUTION") & d.isNull(), F.lit("SUBSTITUTION")))


def _event_kept(e: Column) -> Column:
    return _event_type(e).isNotNull() & V.clean(e, "fixture.id").isNotNull()


def provider_a_events(landed: DataFrame) -> DataFrame:
    """Classified incidents numbered by their position among the document's
    surviving rows. The survivors are filtered inside the document's array,
    so the numbering needs no window or shuffle."""
    docs = landing.provider_documents(landed, A, "events")
    arr = landing.elements("response")
    kept = F.filter(arr, lambda x: V.is_object(x) & _event_kept(x))
    el = docs.select("path", F.posexplode(kept).alias("pos", "e"))
    t = _texts(el, "e", {"t_id": "id", "t_elapsed": "elapsed", "t_type": "type", "t_detail": "detail",
                         "t_fixture": "fixture.id", "t_team": "team.id", "t_player": "player.id",
                         "t_player_name": "player.name", "t_assist": "assist.id",
                         "t_assist_name": "assist.name"}, ["path", "pos"])
    c = t.select("path", "pos", *[_c(n).alias(n) for n in t.columns if n.startswith("t_")],
                 text.lenient_int("t_elapsed").alias("event_minute"))
    kind = F.upper(F.coalesce(F.col("t_type"), F.lit("")))
    detail = F.upper(F.col("t_detail"))
    event_type = (F.when(kind == "GOAL", F.lit("GOAL_SCORED"))
                  .when((kind == "CARD") & (detail == "YELLOW CARD"), F.lit("YELLOW_CARD"))
                  .when((kind == "CARD") & (detail == "RED CARD"), F.lit("RED_CARD"))
                  .when(kind.isin("SUBST", "SUBSTITUTION") & F.col("t_detail").isNull(), F.lit("SUBSTITUTION")))
    source_key = F.coalesce(F.col("t_id"), F.col("t_elapsed"), F.lit("unknown"))
    return c.select(
        F.concat(F.lit(settings.API_FOOTBALL_EVENT_PREFIX), source_key, F.lit("_"),
                 (F.col("pos") + 1).cast("string")).alias("event_id"),
        _prefixed(settings.API_FOOTBALL_MATCH_PREFIX, F.col("t_fixture")).alias("match_id"),
        "event_minute",
        event_type.alias("event_type"),
        _prefixed(settings.API_FOOTBALL_TEAM_PREFIX, F.col("t_team")).alias("team_id"),
        _prefixed(settings.API_FOOTBALL_PLAYER_PREFIX, F.col("t_player")).alias("player_id"),
        F.col("t_player_name").alias("player_name"),
        _prefixed(settings.API_FOOTBALL_PLAYER_PREFIX, F.col("t_assist")).alias("related_player_id"),
        F.col("t_assist_name").alias("related_player_name"),
        F.coalesce(F.col("t_detail"), F.col("t_type")).alias("event_detail"),
        F.lit(A).alias("source_name"),
        source_key.alias("source_entity_id"),
        F.col("path").alias("raw_source_file"),
    )


# --------------------------------------------------------------------------
# Provider B
# --------------------------------------------------------------------------

def provider_b_group_lookup(landed: DataFrame) -> DataFrame:
    docs = landing.provider_documents(landed, B, "standings")
    groups = docs.select("path", "document_set",
                         F.posexplode(landing.elements("standings")).alias("i", "g"))
    rows = groups.select("path", "document_set", "i",
                         V.clean(F.col("g"), "group").alias("group_id"),
                         F.posexplode(V.array_of(F.col("g"), "table")).alias("k", "row"))
    rows = rows.where(V.is_object(F.col("row"))).select(
        "document_set",
        _prefixed(settings.FOOTBALL_DATA_TEAM_PREFIX, V.clean(F.col("row"), "team.id")).alias("team_id"),
        "group_id",
        F.struct("path", "i", "k").alias("doc_order"),
    ).where(F.col("team_id").isNotNull())
    return _last_group(rows)


def provider_b_teams(landed: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    docs = landing.provider_documents(landed, B, "teams")
    el = _elements(docs, landing.elements("teams"))
    t = _texts(el, "e", {"t_id": "id", "t_name": "name", "t_tla": "tla", "t_area_code": "area.code",
                         "t_area_name": "area.name"}, ["document_set", "position", "path"])
    teams = t.select(
        "document_set", "position", F.col("path").alias("raw_source_file"),
        _c("t_id").alias("source_entity_id"), _c("t_name").alias("team_name"),
        F.coalesce(_c("t_tla"), _c("t_area_code")).alias("country_code"),
        _c("t_area_name").alias("confederation"),
    ).where(F.col("source_entity_id").isNotNull()).withColumn(
        "team_id", _prefixed(settings.FOOTBALL_DATA_TEAM_PREFIX, F.col("source_entity_id")))
    joined = _join_group(teams, provider_b_group_lookup(landed))
    return joined.select(
        "team_id", "team_name", "country_code", "confederation", "group_id",
        F.coalesce(F.col("team_name").isin(*run.host_names), F.lit(False)).alias("is_host"),
        F.lit(B).alias("source_name"), "source_entity_id", "raw_source_file", "position",
    )


def provider_b_codes(landed: DataFrame) -> DataFrame:
    """The three-letter code each team document gives a team: team_id, team_name, code."""
    docs = landing.provider_documents(landed, B, "teams")
    el = _elements(docs, landing.elements("teams"))
    t = _texts(el, "e", {"t_id": "id", "t_name": "name", "t_tla": "tla"}, ["position"])
    return t.select(_prefixed(settings.FOOTBALL_DATA_TEAM_PREFIX, _c("t_id")).alias("team_id"),
                    _c("t_name").alias("team_name"), _c("t_tla").alias("code"))


_B_MATCH_PATHS = {
    "t_id": "id", "t_start": "season.startDate", "t_date": "utcDate",
    "t_home": "homeTeam.id", "t_away": "awayTeam.id", "t_home_name": "homeTeam.name",
    "t_away_name": "awayTeam.name", "t_stage": "stage", "t_group": "group", "t_status": "status",
    "t_full_h": "score.fullTime.home", "t_full_a": "score.fullTime.away",
}


def provider_b_matches(landed: DataFrame) -> DataFrame:
    docs = landing.provider_documents(landed, B, "matches")
    docs = docs.select("path", "document_set", "doc", "parts",
                       V.scalar_text("doc", "competition.id").alias("t_comp"),
                       V.scalar_text("doc", "competition.name").alias("t_comp_name"))
    el = docs.select("path", "t_comp", "t_comp_name",
                     F.posexplode(landing.elements("matches")).alias("pos", "e"))
    t = _texts(el, "e", _B_MATCH_PATHS, ["path", "pos", "t_comp", "t_comp_name"])
    c = t.select(
        (F.col("pos") + 1).cast("int").alias("position"), F.col("path").alias("raw_source_file"),
        _c("t_id").alias("source_entity_id"),
        text.extract_year(_c("t_start"), _c("t_date")).alias("competition_year"),
        _c("t_comp").alias("comp_id"), _c("t_comp_name").alias("competition_name"),
        _c("t_home").alias("home_key"), _c("t_away").alias("away_key"),
        _c("t_home_name").alias("home_team_name"), _c("t_away_name").alias("away_team_name"),
        _c("t_stage").alias("stage"), _c("t_group").alias("group_id"), _c("t_date").alias("match_date"),
        text.canonical_status("t_status").alias("status"),
        text.lenient_int("t_full_h").alias("home_score"), text.lenient_int("t_full_a").alias("away_score"),
    ).where(F.col("source_entity_id").isNotNull())
    rows = c.select(
        "position", "raw_source_file",
        _prefixed(settings.FOOTBALL_DATA_MATCH_PREFIX, F.col("source_entity_id")).alias("match_id"),
        F.concat(F.lit("FOOTBALL_DATA-"), _none_text(F.col("comp_id")), F.lit("-"),
                 _none_text(F.col("competition_year").cast("string"))).alias("tournament_id"),
        "competition_name", "competition_year",
        _prefixed(settings.FOOTBALL_DATA_TEAM_PREFIX, F.col("home_key")).alias("home_team_id"),
        _prefixed(settings.FOOTBALL_DATA_TEAM_PREFIX, F.col("away_key")).alias("away_team_id"),
        "home_team_name", "away_team_name",
        F.lit(None).cast("string").alias("stadium"), F.lit(None).cast("string").alias("host_city"),
        "stage", "group_id", "match_date", "status", "home_score", "away_score", "source_entity_id",
    )
    return _finish_matches(rows, B)


# --------------------------------------------------------------------------
# Audit
# --------------------------------------------------------------------------

def _rejected(landed: DataFrame, provider: str, endpoint: str, key: str, id_path: str,
              events: bool = False) -> DataFrame:
    docs = landing.provider_documents(landed, provider, endpoint)
    el = docs.select(F.explode(landing.elements(key)).alias("e"))
    e = F.col("e")
    ok = V.is_object(e) & V.clean(e, id_path).isNotNull()
    if events:
        # Unmapped types are dropped by design, not rejected.
        mapped = _event_type(e).isNotNull()
        ok = V.is_object(e) & (~mapped | V.clean(e, "fixture.id").isNotNull())
    return el.select(F.lit(provider).alias("source_name"),
                     F.when(~ok, 1).otherwise(0).alias("rejected"))


def normalization_audit(landed: DataFrame) -> DataFrame:
    """Per provider: documents, unparsed documents, records produced and
    rejected array elements. Status is always 'completed'."""
    cat = landing.raw_payloads(landed)
    docs = cat.groupBy(F.col("provider").alias("source_name")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(~F.col("parses")).alias("unparsed_documents"))

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("source_name").agg(F.count(F.lit(1)).alias(name))

    teams = counted(provider_a_teams(landed).unionByName(provider_b_teams(landed)), "teams")
    matches = counted(provider_a_matches(landed).unionByName(provider_b_matches(landed)), "matches")
    events = counted(provider_a_events(landed), "match_events")
    rejected = (_rejected(landed, A, "teams", "response", "team.id")
                .unionByName(_rejected(landed, A, "fixtures", "response", "fixture.id"))
                .unionByName(_rejected(landed, A, "events", "response", "fixture.id", events=True))
                .unionByName(_rejected(landed, B, "teams", "teams", "id"))
                .unionByName(_rejected(landed, B, "matches", "matches", "id"))
                .groupBy("source_name").agg(F.sum("rejected").alias("rejected_rows")))
    spark = landed.sparkSession
    base = spark.createDataFrame([(A,), (B,)], "source_name string")
    out = base
    for part in (docs, teams, matches, events, rejected):
        out = out.join(part, "source_name", "left")
    counts = ["documents", "unparsed_documents", "teams", "matches", "match_events", "rejected_rows"]
    return out.select("source_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                      F.lit("completed").alias("status"))


def standard_teams(landed: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    return (provider_a_teams(landed, run).unionByName(provider_b_teams(landed, run))
            .select(*STANDARD_TEAM_COLUMNS))


def standard_matches(landed: DataFrame) -> DataFrame:
    return (provider_a_matches(landed).unionByName(provider_b_matches(landed))
            .select(*STANDARD_MATCH_COLUMNS))


def standard_events(landed: DataFrame) -> DataFrame:
    return provider_a_events(landed).select(*STANDARD_EVENT_COLUMNS)
