"""Resolve the event log into the canonical dimension and fact tables.

Survivorship is an aggregation keyed on the entity id (see
:mod:`matchday.operators.survivorship`): the most trusted source wins, ties
are broken by recency and then by a stable text key, so results do not
depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import settings
from matchday.functions import text
from matchday.operators.survivorship import best_row, first_non_null, ordering

DIM_TEAM_SCHEMA = T.StructType([
    T.StructField("team_id", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("confederation", T.StringType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("is_host", T.BooleanType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("source_entity_id", T.StringType()),
])

DIM_PLAYER_COLUMNS = ["player_id", "player_name", "team_id", "position", "shirt_number", "birth_date",
                      "club", "source_name", "source_entity_id"]

FACT_MATCH_SCHEMA = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("tournament_id", T.StringType()),
    T.StructField("competition_name", T.StringType()),
    T.StructField("competition_year", T.IntegerType()),
    T.StructField("home_team_id", T.StringType()),
    T.StructField("away_team_id", T.StringType()),
    T.StructField("home_team_name", T.StringType()),
    T.StructField("away_team_name", T.StringType()),
    T.StructField("stadium", T.StringType()),
    T.StructField("host_city", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("match_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("winner_team_id", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("source_entity_id", T.StringType()),
])
FACT_MATCH_COLUMNS = [f.name for f in FACT_MATCH_SCHEMA.fields]

FACT_MATCH_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("event_minute", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("related_player_id", T.StringType()),
    T.StructField("related_player_name", T.StringType()),
    T.StructField("event_detail", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("source_entity_id", T.StringType()),
])
FACT_MATCH_EVENT_COLUMNS = [f.name for f in FACT_MATCH_EVENT_SCHEMA.fields]

# Payload fields read by each consumer; a narrow schema keeps JSON decoding cheap.
_TEAM_PAYLOAD = T.StructType([
    T.StructField("team_id", T.StringType()), T.StructField("team_name", T.StringType()),
    T.StructField("country_code", T.StringType()), T.StructField("confederation", T.StringType()),
    T.StructField("group_id", T.StringType()), T.StructField("is_host", T.BooleanType()),
    T.StructField("source_entity_id", T.StringType()),
])
_PLAYER_PAYLOAD = T.StructType([
    T.StructField("player_id", T.StringType()), T.StructField("player_name", T.StringType()),
    T.StructField("team_id", T.StringType()), T.StructField("position", T.StringType()),
    T.StructField("shirt_number", T.IntegerType()), T.StructField("birth_date", T.StringType()),
    T.StructField("club", T.StringType()), T.StructField("source_entity_id", T.StringType()),
    T.StructField("related_player_id", T.StringType()),
    T.StructField("related_player_name", T.StringType()),
])
_MATCH_PAYLOAD = T.StructType([f for f in FACT_MATCH_SCHEMA.fields if f.name != "source_name"])
_INCIDENT_PAYLOAD = T.StructType([
    T.StructField("event_minute", T.IntegerType()), T.StructField("team_id", T.StringType()),
    T.StructField("player_id", T.StringType()), T.StructField("player_name", T.StringType()),
    T.StructField("related_player_id", T.StringType()),
    T.StructField("related_player_name", T.StringType()),
    T.StructField("event_detail", T.StringType()), T.StructField("source_entity_id", T.StringType()),
])


def _payload(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.withColumn("p", F.from_json(F.col("payload_json"), schema))


def dim_team(log: DataFrame) -> DataFrame:
    """One whole row per payload team_id from the most trusted registration."""
    regs = _payload(log.where(F.col("event_type") == "TEAM_REGISTERED"), _TEAM_PAYLOAD)
    flat = regs.select(
        *[F.col("p")[f.name].alias(f.name) for f in _TEAM_PAYLOAD.fields],
        "source_name", "source_timestamp", "payload_json")
    order = ordering(text.source_priority(F.col("source_name")),
                     text.latest_first(F.col("source_timestamp")),
                     F.col("payload_json"))
    cols = ["team_name", "country_code", "confederation", "group_id", "is_host",
            "source_name", "source_entity_id"]
    best = best_row(flat, ["team_id"], order, cols)
    return best.select(
        "team_id", "team_name", "country_code", "confederation", "group_id",
        F.coalesce(F.col("is_host"), F.lit(False)).alias("is_host"),
        "source_name", "source_entity_id")


def dim_player(log: DataFrame) -> DataFrame:
    """One row per player id from registrations and incident sightings."""
    typed = _payload(log.where(
        (F.col("event_type") == "PLAYER_REGISTERED") | F.col("event_type").isin(*settings.MATCH_EVENT_TYPES)),
        _PLAYER_PAYLOAD)
    p = F.col("p")
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    is_reg = F.col("event_type") == "PLAYER_REGISTERED"
    related_name = F.coalesce(p["related_player_name"], p["related_player_id"])

    def present(c):
        return c.isNotNull() & (text.strip(c) != "")

    # 0: registration, 1: primary role, 2: related role.
    candidates = F.explode(F.array(
        F.when(is_reg, F.struct(
            F.lit(0).alias("role"), p["player_id"].alias("player_id"), p["player_name"].alias("player_name"),
            p["team_id"].alias("team_id"), p["position"].alias("position"),
            p["shirt_number"].alias("shirt_number"), p["birth_date"].alias("birth_date"),
            p["club"].alias("club"), p["source_entity_id"].alias("source_entity_id"))),
        F.when(~is_reg & present(p["player_id"]), F.struct(
            F.lit(1).alias("role"), p["player_id"].alias("player_id"), p["player_name"].alias("player_name"),
            p["team_id"].alias("team_id"), null_s.alias("position"), null_i.alias("shirt_number"),
            null_s.alias("birth_date"), null_s.alias("club"), p["source_entity_id"].alias("source_entity_id"))),
        F.when(~is_reg & present(p["related_player_id"]), F.struct(
            F.lit(2).alias("role"), p["related_player_id"].alias("player_id"), related_name.alias("player_name"),
            p["team_id"].alias("team_id"), null_s.alias("position"), null_i.alias("shirt_number"),
            null_s.alias("birth_date"), null_s.alias("club"), p["source_entity_id"].alias("source_entity_id"))),
    )).alias("c")
    rows = typed.select("event_id", "source_name", "source_timestamp", candidates).where(F.col("c").isNotNull())
    flat = rows.select("event_id", "source_name", "source_timestamp", "c.*")
    order = ordering(text.source_priority(F.col("source_name")),
                     F.col("role"),
                     text.latest_first(F.col("source_timestamp")),
                     F.col("event_id"),
                     text.nulls_last(F.col("team_id")))
    cols = [c for c in DIM_PLAYER_COLUMNS if c != "player_id"]
    return best_row(flat, ["player_id"], order, cols).select(*DIM_PLAYER_COLUMNS)


def _lifecycle(log: DataFrame, match_id: Column | None = None) -> tuple[DataFrame, list[str]]:
    """Lifecycle events with typed payload fields and their order in the fold, and the fields it fills.

    ``match_id`` is a column that already holds the payload's match id.
    """
    stage_of = F.col("event_type")
    stage = (F.when(stage_of == "MATCH_SCHEDULED", 0).when(stage_of == "MATCH_STARTED", 1)
             .when(stage_of == "MATCH_FINISHED", 2))
    events = _payload(log.where(stage_of.isin(*settings.LIFECYCLE_STAGE)), _MATCH_PAYLOAD)
    fields = [f.name for f in _MATCH_PAYLOAD.fields]
    flat = events.select(
        *[(match_id if c == "match_id" and match_id is not None else F.col("p")[c]).alias(c) for c in fields],
        F.coalesce(F.col("p")["status"], F.lit("SCHEDULED")).alias("_status"),
        stage.alias("_stage"), "source_name", "source_timestamp", "event_id", "payload_json", "event_type")
    order = ordering(text.source_priority(F.col("source_name")), -F.col("_stage"),
                     text.latest_first(F.col("source_timestamp")), F.col("event_id"), F.col("payload_json"))
    return flat.withColumn("_order", order), [c for c in fields if c not in ("match_id", "status")]


def fact_match(log: DataFrame) -> DataFrame:
    """Fold lifecycle events into one row per payload match_id.

    Events are ordered by source priority, then furthest stage, latest
    source timestamp, event id and payload; each column takes its first non-null
    value in that order. Status is FINISHED once any source finished the
    match, LIVE when the furthest stage is 'started', else the first status.

    Only a match's few deciding events are put in order. Each column then
    compares their places, not their payloads.
    """
    # Dealt by match before payloads are read, which makes rows several times as long.
    flat, value_cols = _lifecycle(deciding_events(log).repartition("match_id"), F.col("match_id"))
    place = F.row_number().over(Window.partitionBy("match_id").orderBy("_order"))
    placed = flat.select("match_id", *value_cols, "_status", "_stage", "source_name", place.alias("_place"))
    folded = first_non_null(
        placed, ["match_id"], F.col("_place"), value_cols,
        extra=[F.max("_stage").alias("_max_stage"),
               F.min_by("_status", "_place").alias("_first_status"),
               F.min_by("source_name", "_place").alias("source_name")])
    status = (F.when(F.col("_max_stage") == 2, F.lit("FINISHED"))
              .when(F.col("_max_stage") == 1, F.lit("LIVE"))
              .otherwise(F.col("_first_status")))
    return folded.withColumn("status", status).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_MATCH_SCHEMA.fields])


#: What :func:`fact_match` reads of an event, after the payload's match id.
DECIDING_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in (
    "match_id", "event_id", "source_name", "event_type", "source_timestamp", "payload_json")])


def deciding_events(log: DataFrame) -> DataFrame:
    """The few events that can decide a column of their match.

    Of events of one match, source and type that fill the same columns, only
    the first in the order of the fold counts. :func:`fact_match` gives the same
    rows for what is left as for the whole log. So it is a state that can be
    stored and merged: the deciding events of new events and those stored
    before, together, give the match as it is now.
    """
    flat, value_cols = _lifecycle(log)
    filled = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in value_cols])
    # Source and stage are the same within a group, so this is the order of the fold.
    row = F.struct(text.latest_first(F.col("source_timestamp")).alias("_latest"), "event_id", "payload_json", "source_timestamp")
    first = flat.groupBy("match_id", "source_name", "event_type", filled.alias("_filled")).agg(F.min(row).alias("_first"))
    return first.select("match_id", "source_name", "event_type", "_first.*").select(*DECIDING_SCHEMA.fieldNames())


def fact_match_event(log: DataFrame) -> DataFrame:
    """One typed row per event of the six match-incident types."""
    events = _payload(log.where(F.col("event_type").isin(*settings.MATCH_EVENT_TYPES)), _INCIDENT_PAYLOAD)
    p = F.col("p")
    return events.select(
        "event_id", "match_id", p["event_minute"].alias("event_minute"), "event_type",
        p["team_id"].alias("team_id"), p["player_id"].alias("player_id"),
        p["player_name"].alias("player_name"), p["related_player_id"].alias("related_player_id"),
        p["related_player_name"].alias("related_player_name"), p["event_detail"].alias("event_detail"),
        "source_name", p["source_entity_id"].alias("source_entity_id"))
