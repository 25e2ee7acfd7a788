"""Batch runs that write: publishing, sinks, full and partial refreshes.

Tables are published as managed tables ``<namespace>.<table>``; a namespace that
is missing is created in a new folder under the target. Each layer is written once
and read back before the next layer is built, which materialises it and cuts
the lineage, so a lost executor only recomputes from the last written layer.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import settings
from matchday.operators.envelope import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from matchday.plans import canonical, events, ledger, quality, standings
from matchday.plans.layers import Layers
from matchday.scratch import scratch_folder, written
from matchday.sources import landing
from matchday.sources.tables import RawInputs

# Namespace of every published table, in publishing order.
PUBLISHED_TABLES: dict[str, str] = {
    "event_log": "event_log",
    "dim_team": "canonical",
    "dim_player": "canonical",
    "fact_match": "canonical",
    "fact_match_event": "canonical",
    "state_group_standings": "state",
    "state_qualification_status": "state",
    "mart_group_standings": "marts",
    "mart_match_center": "marts",
    "mart_team_performance": "marts",
    "source_contribution_report": "quality",
    "quality_report": "quality",
}

# Layer attribute that produces each published table.
LAYER_OF = {
    "event_log": "event_log",
    "dim_team": "dim_team",
    "dim_player": "dim_player",
    "fact_match": "fact_match",
    "fact_match_event": "fact_match_event",
    "state_group_standings": "group_standings",
    "state_qualification_status": "qualification_status",
    "mart_group_standings": "mart_group_standings",
    "mart_match_center": "mart_match_center",
    "mart_team_performance": "mart_team_performance",
    "source_contribution_report": "source_contribution",
}

# Properties of a published table.
INPUT, WRITTEN_AT, ROWS = "matchday.input", "matchday.written_at", "matchday.rows"

# The log is partitioned by source so one source can be rebuilt alone.
_PARTITIONS = {"event_log": ["source_name"]}


class NotReadyError(LookupError):
    """A layer table was asked for before it was published."""


def default_target(spark: SparkSession) -> str:
    """Where a run publishes when no target is given: under the warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/matchday"


def input_digest(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]


def input_target(spark: SparkSession, root: str, name: str) -> str:
    """A folder under the default target that belongs to one input folder, for
    state that must not mix inputs (stream progress, a partially rebuilt log)."""
    return f"{default_target(spark)}/inputs/{input_digest(root)}/{name}"


def input_namespaces(root: str) -> dict[str, str]:
    """Namespaces that belong to one input folder, for jobs that publish single
    tables: they leave the tables of full runs and of other inputs alone."""
    return {table: f"{ns}_{input_digest(root)}" for table, ns in PUBLISHED_TABLES.items()}


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's checkpoint folder; set one only when none is configured."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_folder(spark, "checkpoints"))


def table_name(table: str, namespaces: Mapping[str, str] = PUBLISHED_TABLES) -> str:
    return f"{namespaces[table]}.{table}"


@contextmanager
def _unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Within the block, tasks keep a file open for each partition they meet. By default
    they sort their rows by partition first, which spills a large log to disk once more."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, len(events.SOURCE_NAMES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, table: str, target: str, root: str,
                namespaces: Mapping[str, str] = PUBLISHED_TABLES, fmt: str = "parquet") -> DataFrame:
    """Replace a published table (data and schema) and return it read back.

    Its properties say which input folder ``root`` it was made from, when, and
    how many rows it has.

    A catalog that forgets its tables with the session leaves their files
    behind, so a new namespace never takes over an old one's folder.
    """
    spark = df.sparkSession
    ns = namespaces[table]
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {ns} LOCATION '{target}/{ns}-{uuid.uuid4().hex}'")
    writer = df.write.format(fmt).mode("overwrite")
    if table in _PARTITIONS:
        writer = writer.partitionBy(*_PARTITIONS[table])
    with _unsorted_partitions(spark):
        writer.saveAsTable(f"{ns}.{table}")
    back = spark.table(f"{ns}.{table}")
    marks = {INPUT: input_digest(root), WRITTEN_AT: time.time_ns(), ROWS: back.count()}
    spark.sql(f"ALTER TABLE {ns}.{table} SET TBLPROPERTIES ({', '.join(f"'{k}' = '{v}'" for k, v in marks.items())})")
    return back.select(*df.columns)


def read_published_table(spark: SparkSession, table: str,
                         namespaces: Mapping[str, str] = PUBLISHED_TABLES) -> DataFrame:
    """A published layer table; :class:`NotReadyError` when it is absent."""
    if table not in namespaces:
        raise NotReadyError(f"{table} is not a published table")
    full = table_name(table, namespaces)
    if not spark.catalog.tableExists(full):
        raise NotReadyError(f"{table} has not been published yet")
    return spark.table(full)


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


class Totals(NamedTuple):
    """The summary that every row of a quality report carries."""

    status: str
    total_checks: int
    passed_checks: int
    failed_checks: int


def quality_status(layers: Layers, totals: Totals) -> DataFrame:
    """One row: overall status, check totals and six layer row counts."""
    tables = [("event_log_rows", layers.event_log), ("dim_team_rows", layers.dim_team),
              ("fact_match_rows", layers.fact_match), ("fact_match_event_rows", layers.fact_match_event),
              ("state_group_standings_rows", layers.group_standings),
              ("source_contribution_report_rows", layers.source_contribution)]
    base = layers.spark.createDataFrame([totals], "status string, total_checks bigint, passed_checks bigint, failed_checks bigint")
    return base.select("*", *[_count(df).scalar().alias(name) for name, df in tables])


def standings_extent(standings_table: DataFrame) -> DataFrame:
    """How many tournaments and groups a standings table covers."""
    return standings_table.agg(
        F.count_distinct("tournament_id").cast("bigint").alias("tournaments_found"),
        F.count_distinct(F.struct("tournament_id", "group_id")).cast("bigint").alias("groups_generated"))


def run_summary(layers: Layers, totals: Totals) -> DataFrame:
    """One row of final counts for the operator."""
    counts = [("events_created", layers.event_log), ("teams", layers.dim_team), ("matches", layers.fact_match),
              ("match_events", layers.fact_match_event), ("standings_rows", layers.group_standings),
              ("finished_group_stage_matches_used", standings.finished_group_matches(layers.fact_match))]
    found = standings_extent(layers.group_standings).select("*", *[_count(df).scalar().alias(name) for name, df in counts])
    return found.select(*[name for name, _ in counts[:5]], "tournaments_found", "groups_generated", counts[5][0],
                        F.lit(totals.passed_checks).cast("bigint").alias("quality_checks_passed"),
                        F.lit(totals.failed_checks).cast("bigint").alias("quality_checks_failed"))


def _materialise(layers: Layers, table: str, target: str, namespaces: Mapping[str, str]) -> DataFrame:
    attr = LAYER_OF[table]
    back = write_table(getattr(layers, attr), table, target, layers.raw.root, namespaces)
    layers.__dict__[attr] = back
    return back


def full_refresh(spark: SparkSession, root: str, target: str | None = None,
                 run: settings.RunParams = settings.DEFAULT_RUN, fail_on_quality: bool = False,
                 namespaces: Mapping[str, str] = PUBLISHED_TABLES) -> DataFrame:
    """Rebuild everything from the raw inputs and publish the twelve tables.

    ``namespaces`` names each table's namespace; runs over different inputs that
    should keep their tables side by side need different ones. Returns (table_name, row_count) per published table. The quality report
    is always written first; with ``fail_on_quality`` the run then raises
    :class:`matchday.plans.quality.QualityGateError` if any check failed.
    """
    target = target or default_target(spark)
    layers = Layers(RawInputs(spark, root), run)
    # Parse the landing zone once; every adapter reads the parsed documents.
    ensure_checkpoint_dir(spark)
    layers.raw._cache["landed_files"] = landing.parsed(layers.raw.landed_files).checkpoint(eager=True)
    ledger_path = f"{target}/ingestion_runs"
    # The ledger starts afresh with every full run; each stage appends its row.
    ledger.raw_stages(layers.raw, run).write.mode("overwrite").parquet(ledger_path)
    counts_by_table: dict[str, DataFrame] = {}
    counts_by_table["event_log"] = _materialise(layers, "event_log", target, namespaces)
    ledger.log_stages(layers.raw, layers.event_log, run).write.mode("append").parquet(ledger_path)
    for table in LAYER_OF:
        if table != "event_log":
            counts_by_table[table] = _materialise(layers, table, target, namespaces)
    run_ledger = spark.read.parquet(ledger_path)

    checks = quality.check_queries(layers, run_ledger)
    counts = quality.violation_counts(checks)
    report = write_table(quality.quality_report(spark, counts, quality.violation_details(checks, counts)),
                         "quality_report", target, root, namespaces)
    counts_by_table["quality_report"] = report
    totals = Totals(*quality.report_rows(counts)[0][4:])
    quality_status(layers, totals).write.mode("overwrite").parquet(f"{target}/quality_status")
    run_summary(layers, totals).write.mode("overwrite").parquet(f"{target}/run_summary")

    result = None
    for table, df in counts_by_table.items():
        part = _count(df).select(F.lit(table).alias("table_name"), F.col("n").alias("row_count"))
        result = part if result is None else result.unionByName(part)
    out = spark.createDataFrame(result.collect(), "table_name string, row_count bigint")
    if fail_on_quality:
        quality.enforce_gate(counts)
    return out


def publish_tables(spark: SparkSession, root: str, target: str | None = None,
                   run: settings.RunParams = settings.DEFAULT_RUN,
                   namespaces: Mapping[str, str] = PUBLISHED_TABLES) -> DataFrame:
    """Publish the twelve outputs into their five namespaces."""
    rows = full_refresh(spark, root, target, run, namespaces=namespaces)
    ns = spark.createDataFrame(list(namespaces.items()), "table_name string, namespace string")
    return rows.join(ns, "table_name").select("namespace", "table_name", "row_count")


def per_source_refresh(spark: SparkSession, root: str, source_name: str = "history",
                       target: str | None = None, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    """Rebuild one source's events, replacing only its partition of the log.

    The log is stored partitioned by source_name, so just the chosen source's
    folder is rewritten and the other sources' files stay untouched. The first
    call writes the whole log.
    """
    path = target or input_target(spark, root, "event_log")
    raw = RawInputs(spark, root)
    if not path_exists(spark, path):
        events.event_log(raw, run).write.mode("overwrite").partitionBy("source_name").parquet(path)
    fresh = events.source_events(raw, source_name, run).where(F.col("source_name") == source_name)
    ensure_checkpoint_dir(spark)
    staged = fresh.select(*ENVELOPE_COLUMNS).checkpoint(eager=True)
    # The source's folder is replaced as a whole, so a source without events leaves none behind.
    staged.drop("source_name").write.mode("overwrite").parquet(f"{path}/source_name={source_name}")
    stored = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    return stored.where(F.col("source_name") == source_name).select(*ENVELOPE_COLUMNS)


def _store_of(spark: SparkSession, path: str):
    """A path's file system, and the path as that system takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    system, place = _store_of(spark, path)
    return system.exists(place)


def batch_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the folders ``batch=<number>`` in a folder."""
    system, place = _store_of(spark, path)
    names = [status.getPath().getName() for status in system.listStatus(place)] if system.exists(place) else []
    return [int(name[len("batch="):]) for name in names if name.startswith("batch=")]


# -------------------------------------------------------------- incremental fold

# Hash buckets of an incrementally merged table. A merge rewrites whole
# buckets, so size this to the table: about one GB per bucket at scale. A
# stored table must keep the count it was written with.
UPSERT_BUCKETS = 64


def _bucket(col: str, buckets: int = UPSERT_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _store_buckets(df: DataFrame, path: str) -> None:
    """Replace only the buckets present in ``df`` under ``path``.

    The rows are checkpointed first so that the write never reads the folder
    it replaces, and replaying the same batch writes the same rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    staged = df.checkpoint(eager=True)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def fold_matches(log: DataFrame, match_ids: DataFrame) -> DataFrame:
    """fact_match rows of the given payload match ids, folded from all their events."""
    ids = match_ids.select(F.col("match_id").alias("_mid")).distinct()
    payload_id = F.get_json_object(F.col("payload_json"), "$.match_id")
    scoped = (log.where(F.col("event_type").isin(*settings.LIFECYCLE_STAGE))
              .join(ids, payload_id.eqNullSafe(F.col("_mid")), "left_semi"))
    return canonical.fact_match(scoped)


def fact_match_upsert(spark: SparkSession, root: str, cutoff: str = "2026-06-01T00:00:00Z",
                      target: str | None = None, run: settings.RunParams = settings.DEFAULT_RUN,
                      buckets: int = UPSERT_BUCKETS) -> DataFrame:
    """Build fact_match without the incidents that arrived after ``cutoff``,
    then merge those incidents in, refolding only the matches they touch.

    The stored table is bucketed on match_id; a merge rewrites only the
    buckets that hold touched matches.
    """
    target = target or input_target(spark, root, "upsert")
    path = f"{target}/fact_match"
    raw = RawInputs(spark, root)
    late = F.col("received_at") > F.to_timestamp(F.lit(cutoff))
    before = RawInputs(spark, root)
    before._cache["feed_incidents"] = raw.feed_incidents.where(~late)
    # The sources are read once. What decides their matches is kept, and the merge only adds the events that arrived.
    log = events.event_log(before, run, set(settings.LIFECYCLE_STAGE))
    known = written(canonical.deciding_events(log), "deciding-events")
    initial = canonical.fact_match(known).withColumn("bucket", _bucket("match_id", buckets))
    initial.write.mode("overwrite").partitionBy("bucket").parquet(path)

    # Incidents without a time of arrival were left out above.
    arrived = events.feed_incident_events(raw.feed_incidents.where(F.coalesce(late, F.lit(True))), run)
    merge_incidents(spark, known.unionByName(arrived.select(*known.columns)), raw.feed_incidents.where(late), path, buckets)
    return spark.read.parquet(path).select(*canonical.FACT_MATCH_COLUMNS)


def merge_incidents(spark: SparkSession, log: DataFrame, batch: DataFrame, path: str,
                    buckets: int = UPSERT_BUCKETS) -> None:
    """Refold the matches a batch of incidents touches and store them."""
    touched = batch.select("match_id").distinct()
    refolded = fold_matches(log, touched).withColumn("bucket", _bucket("match_id", buckets))
    buckets = refolded.select("bucket").distinct()
    current = spark.read.parquet(path).join(buckets, "bucket", "left_semi")
    kept = current.join(touched.select(F.col("match_id").alias("_mid")),
                        F.col("match_id").eqNullSafe(F.col("_mid")), "left_anti")
    merged = kept.unionByName(refolded.select(*kept.columns))
    _store_buckets(merged, path)

