"""The ingestion ledger: one row per source stage with status and count.

Each stage that reads raw tables is counted by itself, so a damaged file fails
only its own stage. A stage whose input is absent or empty is 'skipped'; one
whose read raises is 'failed'; malformed documents only lose their own rows, and
a stage whose documents give no record at all is still 'completed'.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import settings
from matchday.plans import providers
from matchday.sources import landing
from matchday.sources.tables import RawInputs

LEDGER_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("detail", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("output_path", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
])


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def _documents(landed: DataFrame) -> DataFrame:
    """How many JSON documents have landed of each source, as (folder, documents)."""
    return (landed.where(F.lower("path").endswith(".json")).groupBy(F.split_part("path", F.lit("/"), F.lit(2)).alias("folder"))
            .agg(F.count(F.lit(1)).alias("documents")))


def _stage(name: str, counted: DataFrame, detail, output_path: str, run: settings.RunParams,
           inputs: Column | None = None) -> DataFrame:
    return counted.select(
        F.lit(name).alias("source_name"),
        F.when((F.col("n") if inputs is None else inputs) > 0, F.lit("completed")).otherwise(F.lit("skipped")).alias("status"),
        F.col("n").alias("record_count"), detail.alias("detail"),
        F.lit(run.batch_id).alias("run_id"), F.lit(output_path).alias("output_path"),
        F.current_timestamp().alias("started_at"), F.current_timestamp().alias("completed_at"))


def _is_missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


def _done(spark: SparkSession, names: list[str], plan: Callable[[], DataFrame], run: settings.RunParams) -> DataFrame:
    """The ledger rows of the stages ``names``, counted now; an error becomes their status."""
    try:
        return spark.createDataFrame(plan().collect(), LEDGER_SCHEMA)
    except (PySparkException, Py4JJavaError) as exc:
        status = "skipped" if _is_missing(exc) else "failed"
        return spark.createDataFrame([(name, status, 0, str(exc), run.batch_id, None, None, None) for name in names], LEDGER_SCHEMA)


def source_ingestion_ledger(raw: RawInputs, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    spark = raw.spark
    parts: list[DataFrame] = []

    def stage(name: str, build, detail_fn=None, inputs_fn=None):
        def plan() -> DataFrame:
            detail = detail_fn() if detail_fn else F.concat(F.col("n").cast("string"), F.lit(" records"))
            return _stage(name, _count(build()), detail, raw.root, run, inputs_fn and inputs_fn())

        parts.append(_done(spark, [name], plan, run))

    stage("sample_teams", lambda: raw.feed_teams)
    stage("sample_fixtures", lambda: raw.feed_fixtures)
    stage("sample_match_events", lambda: raw.feed_incidents)

    def schedule_records():
        landed = raw.landed_files
        teams = landing.schedule_team_records(landed).select(F.lit(1).alias("x"))
        matches = landing.schedule_match_records(landed).select(F.lit(1).alias("x"))
        return teams.unionByName(matches)

    def schedule_detail():
        files = landing.file_inventory(raw.landed_files, "landing/schedule").agg(F.count(F.lit(1)).alias("f"))
        return F.concat(files.scalar().cast("string"), F.lit(" files discovered"))

    def schedule_documents():
        return F.coalesce(_documents(raw.landed_files).where("folder = 'schedule'").select("documents").scalar(), F.lit(0))

    stage("openfootball", schedule_records, schedule_detail, schedule_documents)

    def history_records():
        return (raw.history_teams.select(F.lit(1).alias("x"))
                .unionByName(raw.history_players.select(F.lit(1).alias("x")))
                .unionByName(raw.history_matches.select(F.lit(1).alias("x"))))

    stage("history", history_records)

    def provider_stages() -> DataFrame:
        landed = raw.landed_files
        produced = (providers.standard_teams(landed, run).select("source_name")
                    .unionByName(providers.standard_matches(landed).select("source_name"))
                    .unionByName(providers.standard_events(landed).select("source_name"))
                    .groupBy("source_name").agg(F.count(F.lit(1)).cast("bigint").alias("n")))
        expected = spark.createDataFrame([(p,) for p in settings.PROVIDER_SOURCES], "source_name string")
        documents = _documents(landed).withColumnRenamed("folder", "source_name")
        counted = expected.join(produced, "source_name", "left").join(documents, "source_name", "left").select(
            "documents", F.concat(F.col("source_name"), F.lit("_normalization")).alias("stage"),
            F.coalesce(F.col("n"), F.lit(0)).alias("n"))
        return counted.select(
            F.col("stage").alias("source_name"),
            F.when(F.col("documents") > 0, F.lit("completed")).otherwise(F.lit("skipped")).alias("status"),
            F.col("n").alias("record_count"),
            F.concat(F.col("n").cast("string"), F.lit(" standard records")).alias("detail"),
            F.lit(run.batch_id).alias("run_id"), F.lit(raw.root).alias("output_path"),
            F.current_timestamp().alias("started_at"), F.current_timestamp().alias("completed_at"))

    # Both from one plan: records produced, counted per provider.
    parts.append(_done(spark, [f"{provider}_normalization" for provider in settings.PROVIDER_SOURCES], provider_stages, run))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])


def raw_stages(raw: RawInputs, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    """Ledger rows of the stages read straight from raw tables (flat feed, history)."""
    def tables(names: list[str]) -> DataFrame:
        parts = [raw.table(n).select(F.lit(1).alias("x")) for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    rows = [_done(raw.spark, [stage], lambda stage=stage, names=names: _stage(
                stage, _count(tables(names)), F.concat(F.col("n").cast("string"), F.lit(" records")), raw.root, run), run)
            for stage, names in (("sample_teams", ["feed_teams"]), ("sample_fixtures", ["feed_fixtures"]),
                                 ("sample_match_events", ["feed_incidents"]),
                                 ("history", ["history_teams", "history_players", "history_matches"]))]
    out = rows[0]
    for p in rows[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])


def log_stages(raw: RawInputs, log: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    """Ledger rows of the schedule and provider stages, read from an already
    written event log instead of parsing the landing zone again.

    Every schedule record and every provider standard record (team, match,
    incident) becomes exactly one event, so counting the log's events per
    source gives the same record counts in one pass over the log.
    """
    spark = raw.spark
    per_source = (log.where(F.col("source_name").isin("openfootball", *settings.PROVIDER_SOURCES))
                  .groupBy("source_name").agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    stages = [("openfootball", "openfootball")] + [(p, f"{p}_normalization") for p in settings.PROVIDER_SOURCES]
    expected = spark.createDataFrame(stages, "source_name string, stage string")
    files = landing.file_inventory(raw.landed_files, "landing/schedule").agg(F.count(F.lit(1)).alias("f"))
    folder = F.when(F.col("source_name") == "openfootball", "schedule").otherwise(F.col("source_name"))
    counted = (expected.withColumn("folder", folder).join(per_source, "source_name", "left")
               .join(_documents(raw.landed_files), "folder", "left")).select(
        "stage", "documents", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    detail = (F.when(F.col("stage") == "openfootball",
                     F.concat(files.scalar().cast("string"), F.lit(" files discovered")))
              .otherwise(F.concat(F.col("n").cast("string"), F.lit(" standard records"))))
    return counted.select(
        F.col("stage").alias("source_name"),
        F.when(F.col("documents") > 0, F.lit("completed")).otherwise(F.lit("skipped")).alias("status"),
        F.col("n").cast("bigint").alias("record_count"), detail.alias("detail"),
        F.lit(run.batch_id).alias("run_id"), F.lit(raw.root).alias("output_path"),
        F.current_timestamp().alias("started_at"), F.current_timestamp().alias("completed_at"))
