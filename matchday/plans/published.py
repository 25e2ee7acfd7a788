"""The tables that serving reads: those last published for an input folder.

A full refresh publishes all of them, and jobs for single tables publish
theirs. Each table's properties name its input, so tables of other inputs are
never taken for it, and the newest one counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators.envelope import ENVELOPE_COLUMNS
from matchday.plans import ledger, quality, refresh
from matchday.plans.layers import Layers

TABLE_OF = {layer: table for table, layer in refresh.LAYER_OF.items()} | {"quality_report": "quality_report"}


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def find(spark: SparkSession, root: str, table: str,
         namespaces: Mapping[str, str] = refresh.PUBLISHED_TABLES) -> tuple[str, int]:
    """Full name and number of rows of the table last published for ``root``.

    It is in one of ``namespaces`` or in those of single-table jobs. Raises
    :class:`matchday.plans.refresh.NotReadyError` when it is in neither.
    """
    found = []
    for places in (namespaces, refresh.input_namespaces(root)):
        name = refresh.table_name(table, places)
        if spark.catalog.tableExists(name):
            marks = _properties(spark, name)
            if marks.get(refresh.INPUT) == refresh.input_digest(root):
                found.append((int(marks[refresh.WRITTEN_AT]), name, int(marks[refresh.ROWS])))
    if not found:
        raise refresh.NotReadyError(f"{table} has not been published for {root}")
    return max(found)[1:]


class PublishedLayers(Layers):
    """Layers read from published tables; one that is absent is built and published first."""

    def _keep(self, layer: str, build: Callable[[], DataFrame]) -> DataFrame:
        try:
            df = self.spark.table(find(self.spark, self.raw.root, TABLE_OF[layer])[0])
            return df.select(*ENVELOPE_COLUMNS) if layer == "event_log" else df
        except refresh.NotReadyError:
            return publish(self, layer, build())

    @cached_property
    def quality_report(self) -> DataFrame:
        return self._keep("quality_report", lambda: checked(self))

    @property
    def totals(self) -> refresh.Totals:
        """The summary of the saved quality report."""
        return refresh.Totals(*self.quality_report.select(*refresh.Totals._fields).first())


def stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table last published for ``root``, with the columns it has. One that
    no run has published is built and published first."""
    try:
        return spark.table(find(spark, root, table)[0])
    except refresh.NotReadyError:
        getattr(PublishedLayers.from_folder(spark, root, materialise="tables"), refresh.LAYER_OF[table])
        return spark.table(find(spark, root, table)[0])


def publish(layers: Layers, layer: str, df: DataFrame) -> DataFrame:
    """Replace a layer's own table of this input and return it read back."""
    root = layers.raw.root
    return refresh.write_table(df, TABLE_OF[layer], refresh.default_target(layers.spark), root, refresh.input_namespaces(root))


def checked(layers: Layers) -> DataFrame:
    """The quality report of all rules over ``layers``."""
    layers.event_log  # built first, so that absent layers come from it
    checks = quality.check_queries(layers, lambda: ledger.source_ingestion_ledger(layers.raw, layers.run))
    counts = quality.violation_counts(checks)
    return quality.quality_report(layers.spark, counts, quality.violation_details(checks, counts))


def serving_summary(spark: SparkSession, root: str,
                    namespaces: Mapping[str, str] = refresh.PUBLISHED_TABLES) -> DataFrame:
    """One row of counts for a dashboard, from the tables as they were last published.

    Row counts come from the tables' properties; only the standings and the
    saved report are read. Raises :class:`matchday.plans.refresh.NotReadyError`,
    which names the table, when one has not been published for ``root``.
    """
    counted = {"events_created": "event_log", "teams": "dim_team", "matches": "fact_match",
               "match_events": "fact_match_event", "standings_rows": "state_group_standings"}
    found = {table: find(spark, root, table, namespaces) for table in [*counted.values(), "quality_report"]}
    report = spark.table(found["quality_report"][0])
    return refresh.standings_extent(spark.table(found["state_group_standings"][0])).select(
        *[F.lit(found[table][1]).cast("bigint").alias(name) for name, table in counted.items()],
        "tournaments_found", "groups_generated",
        *[report.agg(F.max(f"{kind}_checks").cast("bigint")).scalar().alias(f"quality_checks_{kind}") for kind in ("passed", "failed")])
