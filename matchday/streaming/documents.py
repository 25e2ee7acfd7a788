"""Continuous ingestion of landed JSON documents with Structured Streaming.

Matches, incidents and schedules are complete within their document, so a
micro-batch turns them into events as they come. Teams are not: their group
stands in the standings document of the same document set, which may land
before or long after the teams. Every micro-batch writes four tables, each in a
folder of its own:

* ``events``: events of the batch's documents that need no other document;
* ``lookups``: its teams and standings documents, in buckets of document sets;
* ``teams``: for each document set with a new document in ``lookups``, the
  events of all its teams that have landed, with their groups as known now;
* ``rejected``: path and reason of each document that can't be read.

Readers take a set's latest team events and all of the others. A batch reads
back the buckets of the sets that it names and nothing else. A restart that
replays a batch replaces that batch's folders by the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import settings
from matchday.operators.envelope import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from matchday.plans import events
from matchday.plans.refresh import input_target
from matchday.scratch import written_for_now
from matchday.sources import landing
from matchday.sources.tables import FILES_PER_BATCH, table_pattern

LANDED = "path string, modified_at timestamp, size bigint, content string"
SET_KEY = ["provider", "document_set"]
#: Parts that the stored teams and standings documents are divided into. Raise it
#: for large landing zones, before the first batch: a batch reads whole parts.
BUCKETS = 16


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*SET_KEY), F.lit(BUCKETS)).cast("int")


class DocumentStream:
    """Tables of one stream of landed documents under ``target``."""

    def __init__(self, spark: SparkSession, target: str, run: settings.RunParams = settings.DEFAULT_RUN):
        self.spark, self.target, self.run = spark, target, run
        # An object that repeats a key keeps its last value instead of being rejected.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def _store(self, rows: DataFrame, table: str, batch: int, *partitions: str) -> None:
        rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{self.target}/{table}/batch={batch}")

    def _stored(self, table: str, schema: T.StructType) -> DataFrame:
        """All rows of a table with the batch that wrote them."""
        schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.target}/{table}")

    # ------------------------------------------------------------ per batch

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Store the events of a batch of documents, and anew those of teams whose set it adds to."""
        with written_for_now(landing.parsed(batch), "documents") as docs:
            self._store(landing.rejected_documents(docs), "rejected", batch_id)
            alone = (events.schedule_events(docs, self.run)
                     .unionByName(events.provider_incident_events(docs, self.run))
                     .unionByName(events.route_lifecycle(docs, self.run)))
            self._store(alone.select(*ENVELOPE_COLUMNS), "events", batch_id)
            lookups = landing.with_path_parts(docs).where(
                F.col("provider").isin(*settings.PROVIDER_SOURCES) & F.col("endpoint").isin("teams", "standings"))
            self._store(lookups.select(*docs.columns, *SET_KEY, _bucket().alias("bucket")), "lookups", batch_id, "bucket")
            changed = lookups.select(*SET_KEY).distinct()
            self._store(self._team_events(changed, docs.schema), "teams", batch_id)

    def _team_events(self, sets: DataFrame, schema: T.StructType) -> DataFrame:
        """Events of all teams that have landed in the given document sets, with the key of their set."""
        buckets = [row["bucket"] for row in sets.select(_bucket().alias("bucket")).distinct().collect()]  # BUCKETS at most
        schema = T.StructType([*schema.fields, *[T.StructField(name, T.StringType()) for name in SET_KEY],
                               T.StructField("bucket", T.IntegerType())])
        stored = self._stored("lookups", schema).where(F.col("bucket").isin(buckets))
        wanted = sets.select(*[F.col(name).alias(f"_{name}") for name in SET_KEY])
        same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in SET_KEY]
        docs = stored.join(wanted, same, "left_semi").drop("batch", "bucket", *SET_KEY)
        found = events.provider_team_events(docs, self.run).select(*ENVELOPE_COLUMNS)
        placed = landing.with_path_parts(found.withColumn("path", F.get_json_object("payload_json", "$.raw_source_file")))
        return placed.select(*ENVELOPE_COLUMNS, *SET_KEY)

    # ------------------------------------------------------------ driving

    def run_available(self, source_dir: str, pattern: str = "*.parquet", max_files_per_trigger: int = 1) -> None:
        """Consume every file of landed documents in ``source_dir`` that matches ``pattern``
        or is in a folder that does, then stop. Rerunning resumes from the saved offsets."""
        stream = (self.spark.readStream.schema(LANDED).option("maxFilesPerTrigger", max_files_per_trigger)
                  .parquet(f"{source_dir.rstrip('/')}/{pattern}"))
        (stream.writeStream.option("checkpointLocation", f"{self.target}/progress").foreachBatch(self.merge)
         .trigger(availableNow=True).start().awaitTermination())

    # ------------------------------------------------------------ results

    def events(self) -> DataFrame:
        """The event log of all documents that have landed."""
        alone = self._stored("events", ENVELOPE_SCHEMA)
        keyed = T.StructType([*ENVELOPE_SCHEMA.fields, *[T.StructField(name, T.StringType()) for name in SET_KEY]])
        teams = self._stored("teams", keyed)
        latest = teams.groupBy(*SET_KEY).agg(F.max("batch").alias("_batch")).select(
            "_batch", *[F.col(name).alias(f"_{name}") for name in SET_KEY])
        same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in SET_KEY]
        current = teams.join(latest, [*same, F.col("batch") == F.col("_batch")], "left_semi")
        return alone.select(*ENVELOPE_COLUMNS).unionByName(current.select(*ENVELOPE_COLUMNS))

    def rejected(self) -> DataFrame:
        """Documents that couldn't be read: path and reason."""
        schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())])
        return self._stored("rejected", schema).select("path", "reason")


def landed_documents_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest landed_files as a stream; the events of all its documents."""
    stream = DocumentStream(spark, target or input_target(spark, root, "documents"))
    stream.run_available(root, table_pattern("landed_files"), FILES_PER_BATCH)
    return stream.events()
