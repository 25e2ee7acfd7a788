"""Continuous ingestion of flat-feed incidents with Structured Streaming.

Every micro-batch adds to four stored tables, each in a folder of its own:

* ``incidents``: the latest version of each incident that the batch brings;
* ``folds``: the events among them that decide a column of their match;
* ``matches``: the rows of the matches that the batch names, folded from the
  deciding events that have ever been stored for them;
* ``tables``: a new group table for each group with such a match.

Readers take the latest entry per source event, match or group. A batch reads
the buckets that hold its matches and groups, never the incidents of earlier
batches, and writes only what it changes. Every ``COMPLETE``-th batch stores all
tables whole, and nothing older is read after it, so the number of files that a
reader meets stays bounded; folders of older batches may be deleted at any time.

Arrival order does not matter, and nothing is dropped for lateness: the latest
version is the one with the greatest ``received_at`` (exact ties resolved column
by column). Offsets are checkpointed. A restart that replays a batch replaces
that batch's folders by the same rows: nothing is lost and nothing is counted
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import settings
from matchday.functions import text
from matchday.plans import canonical, events, standings
from matchday.plans.refresh import batch_numbers, input_target, path_exists
from matchday.scratch import written
from matchday.sources.tables import FILES_PER_BATCH, RawInputs, table_pattern

INCIDENT_COLUMNS = [
    "source_event_id", "match_id", "event_type", "event_minute", "team_id", "player_id",
    "related_player_id", "event_detail", "home_score", "away_score", "winner_team_id",
    "source_timestamp", "received_at",
]
# The batch number of what is known before any incident arrives.
FIXTURES = -1
#: Batches with a multiple of this number store whole tables.
COMPLETE = 20
#: Parts that the stored matches and their deciding events are divided into. Raise
#: it for large feeds, before the first batch: a batch reads whole parts.
BUCKETS = 16


def _bucket(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int")


def latest_versions(incidents: DataFrame) -> DataFrame:
    """One row per source_event_id: the version with the latest received_at.

    Exact ties go by each column in turn, smallest first with nulls last. These
    sort keys hold every column, so a row is carried once and read back from them.
    """
    keys = [(-F.unix_micros("received_at")).alias("received_at")]
    for c in INCIDENT_COLUMNS:
        if c not in ("source_event_id", "received_at"):
            keys += [F.col(c).isNull().alias(f"no_{c}"), F.col(c)]
    best = incidents.groupBy("source_event_id").agg(F.min(F.struct(*keys)).alias("_best"))
    received = F.timestamp_micros(-F.col("_best.received_at"))
    return best.select("source_event_id", *[(received if c == "received_at" else F.col("_best")[c]).alias(c)
                                            for c in INCIDENT_COLUMNS[1:]])


def _latest_matches(stored: DataFrame) -> DataFrame:
    row = F.struct(*canonical.FACT_MATCH_COLUMNS)
    return stored.groupBy(F.col("match_id").alias("_mid")).agg(F.max_by(row, "batch").alias("row")).select("row.*")


def _values(df: DataFrame, bucket: str) -> list[int]:
    """The different buckets in a column: ``BUCKETS`` at most."""
    return [row[0] for row in df.select(bucket).distinct().collect()]


class IncidentStream:
    """Tables of one incident stream under ``target``."""

    def __init__(self, spark: SparkSession, root: str, target: str,
                 run: settings.RunParams = settings.DEFAULT_RUN):
        self.spark, self.target, self.run = spark, target, run
        raw = RawInputs(spark, root)
        # Static part of the flat feed: registered teams and scheduled fixtures.
        self.static_events = written(events.feed_team_events(raw.feed_teams, run)
                                     .unionByName(events.feed_fixture_events(raw.feed_fixtures, run)), "feed")
        self.dim_team = written(canonical.dim_team(self.static_events), "teams")
        bucket = T.StructField("bucket", T.IntegerType())
        self.schemas = {
            "incidents": raw.feed_incidents.select(*INCIDENT_COLUMNS).schema,
            "folds": T.StructType([*canonical.DECIDING_SCHEMA.fields, bucket]),
            "matches": T.StructType([*canonical.FACT_MATCH_SCHEMA.fields, bucket]),
            "tables": standings.STANDINGS_SCHEMA,
        }
        if not path_exists(spark, f"{target}/tables/batch={FIXTURES}"):
            self._merge_matches(self.static_events, FIXTURES)

    def _store(self, rows: DataFrame, table: str, batch: int, *partitions: str) -> None:
        rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{self.target}/{table}/batch={batch}")

    def _stored(self, table: str, until: int | None = None) -> DataFrame:
        """Rows of a table with the batch that wrote them, up to batch ``until``, from the last whole one on."""
        until = max(batch_numbers(self.spark, f"{self.target}/tables"), default=FIXTURES) if until is None else until
        schema = T.StructType([*self.schemas[table].fields, T.StructField("batch", T.LongType())])
        first = until // COMPLETE * COMPLETE if until >= 0 else FIXTURES
        return self.spark.read.schema(schema).parquet(f"{self.target}/{table}").where(F.col("batch").between(first, until))

    # ------------------------------------------------------------ per batch

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's incidents, then the matches and group tables they change."""
        rows = batch.select(*INCIDENT_COLUMNS)
        if batch_id % COMPLETE == 0 and batch_id:
            rows = rows.unionByName(self._stored("incidents", batch_id - 1).select(*INCIDENT_COLUMNS))
        self._store(latest_versions(rows), "incidents", batch_id)
        # A replaced version still is an event of its match.
        self._merge_matches(events.feed_incident_events(batch.select(*INCIDENT_COLUMNS), self.run), batch_id)

    def _merge_matches(self, log: DataFrame, batch_id: int) -> None:
        whole = batch_id == FIXTURES or batch_id % COMPLETE == 0
        if whole and batch_id != FIXTURES:
            earlier = self._stored("folds", batch_id - 1).select(*canonical.DECIDING_SCHEMA.fieldNames())
            log = log.select(*earlier.columns).unionByName(earlier)
        self._store(canonical.deciding_events(log).withColumn("bucket", _bucket("match_id")), "folds", batch_id, "bucket")

        folds = self._stored("folds", batch_id)
        if not whole:
            new = folds.where(F.col("batch") == batch_id).select(F.col("match_id").alias("_mid"), "bucket").distinct()
            folds = (folds.where(F.col("bucket").isin(_values(new, "bucket")))
                     .join(new.drop("bucket"), F.col("match_id").eqNullSafe(F.col("_mid")), "left_semi"))
        # Incidents carry no group, so a match stays in the bucket of its fixture's group.
        self._store(canonical.fact_match(folds).withColumn("bucket", _bucket(*standings.GROUP_KEY)), "matches", batch_id, "bucket")

        matches, groups = self._stored("matches", batch_id), None
        if not whole:
            changed = matches.where(F.col("batch") == batch_id)
            groups = standings.group_matches(changed).select(*standings.GROUP_KEY).distinct()
            near = matches.where(F.col("bucket").isin(_values(groups.select(_bucket(*standings.GROUP_KEY).alias("bucket")), "bucket")))
            matches = near.join(groups, standings.GROUP_KEY, "left_semi")
        table = standings.group_standings(_latest_matches(matches), self.dim_team, self.run.points)
        if groups is not None:  # a group without a table keeps a row without a team, which replaces its earlier table
            table = groups.join(table, standings.GROUP_KEY, "left")
        self._store(table.select(*standings.STANDINGS_COLUMNS), "tables", batch_id)

    # ------------------------------------------------------------ driving

    def run_available(self, source_dir: str, pattern: str = "*.parquet",
                      max_files_per_trigger: int = 1) -> None:
        """Consume every file that has landed in ``source_dir`` (matching
        ``pattern``, or in a folder that does), then stop. Rerunning resumes
        from the saved offsets."""
        stream = (self.spark.readStream.schema(self.schemas["incidents"])
                  .option("maxFilesPerTrigger", max_files_per_trigger)
                  .parquet(f"{source_dir.rstrip('/')}/{pattern}"))
        query = (stream.writeStream
                 .option("checkpointLocation", f"{self.target}/progress")
                 .foreachBatch(self.merge)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    # ------------------------------------------------------------ results

    def incidents(self) -> DataFrame:
        """The latest version of each source event."""
        return latest_versions(self._stored("incidents")).select(*INCIDENT_COLUMNS)

    def matches(self) -> DataFrame:
        """The latest fold of each match."""
        return _latest_matches(self._stored("matches"))

    def standings(self) -> DataFrame:
        """The latest table of each group."""
        latest = F.max("batch").over(Window.partitionBy(*standings.GROUP_KEY))
        return (self._stored("tables").withColumn("_latest", latest)
                .where((F.col("batch") == F.col("_latest")) & F.col("team_id").isNotNull())
                .select(*standings.STANDINGS_COLUMNS))


def streaming_event_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest feed_incidents as a stream; the latest version of every event."""
    target = target or input_target(spark, root, "incidents")
    stream = IncidentStream(spark, root, target)
    stream.run_available(root, table_pattern("feed_incidents"), FILES_PER_BATCH)
    return stream.incidents()


def live_standings_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The flat feed's group tables, kept current as incidents stream in."""
    target = target or input_target(spark, root, "live_standings")
    stream = IncidentStream(spark, root, target)
    stream.run_available(root, table_pattern("feed_incidents"), FILES_PER_BATCH)
    return stream.standings()
