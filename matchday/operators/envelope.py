"""The fixed fifteen-column event envelope.

Every source adapter ends in :func:`to_events`, which wraps a record in the
envelope: a deterministic ``event_id``, cleaned references, a JSON payload
with sorted keys that keeps nulls, and the run's batch stamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import settings
from matchday.functions import text

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("payload_json", T.StringType()),
    T.StructField("source_timestamp", T.StringType()),
    T.StructField("ingestion_timestamp", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("error_reason", T.StringType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def _null():
    return F.lit(None).cast("string")


def _lit(value: Column | str | None) -> Column:
    if value is None:
        return _null()
    return value if isinstance(value, Column) else F.lit(value)


def _ref(value: Column | str | None) -> Column:
    """A cleaned reference; a string names a column of the input."""
    if value is None:
        return _null()
    return text.clean_ref(value)


def to_events(
    df: DataFrame,
    *,
    source_name: Column | str,
    event_type: Column | str,
    entity_type: Column | str,
    entity_id: Column | str,
    payload: dict[str, Column],
    match_id: Column | str | None = None,
    team_id: Column | str | None = None,
    player_id: Column | str | None = None,
    source_timestamp: Column | str | None = None,
    run: settings.RunParams = settings.DEFAULT_RUN,
) -> DataFrame:
    """Project records into envelope rows (one event per input row).

    ``source_name``, ``event_type``, ``entity_type`` and ``entity_id`` given
    as strings are literals; the references ``match_id``, ``team_id``,
    ``player_id`` and ``source_timestamp`` given as strings name columns.
    """
    src, etype, ent = _lit(source_name), _lit(event_type), _lit(entity_id)
    return df.select(
        F.concat(src, F.lit(":"), etype, F.lit(":"), ent).alias("event_id"),
        src.alias("source_name"),
        etype.alias("event_type"),
        _lit(entity_type).alias("entity_type"),
        ent.alias("entity_id"),
        _ref(match_id).alias("match_id"),
        _ref(team_id).alias("team_id"),
        _ref(player_id).alias("player_id"),
        text.payload_json(payload).alias("payload_json"),
        _ref(source_timestamp).alias("source_timestamp"),
        F.lit(run.ingestion_timestamp).alias("ingestion_timestamp"),
        F.lit(run.batch_id).alias("batch_id"),
        F.lit(settings.SCHEMA_VERSION).alias("schema_version"),
        F.lit(True).alias("is_valid"),
        _null().alias("error_reason"),
    )


def empty_events(spark) -> DataFrame:
    return spark.createDataFrame([], ENVELOPE_SCHEMA)
