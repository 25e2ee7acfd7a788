"""The layers of one run, built lazily from the raw inputs.

Each property is a DataFrame plan; nothing runs until an action. A batch
run materialises the log and the canonical tables by writing them (see
:mod:`matchday.plans.refresh`), which also cuts the lineage; an ad-hoc query
simply composes the plans and lets Catalyst prune what it does not need.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchday import settings
from matchday.plans import canonical, events, marts, standings
from matchday.scratch import written
from matchday.sources import landing
from matchday.sources.tables import RawInputs


@dataclass
class Layers:
    """Lazily built layers.

    ``materialise`` chooses how layers are built: ``"scoped"`` builds each
    canonical table from a log holding only the event types it reads (the
    other sources are not even planned, nothing is checkpointed); ``"log"``
    writes the whole event log once and builds every layer from it; ``"all"``
    writes every layer, for jobs such as the quality report that read each
    layer several times; ``"tables"`` writes every layer but builds it from a
    scoped log, for queries that serve single tables; ``None`` keeps
    everything lazy over the whole log. Layers are written as Parquet in the
    cluster's shared folder, so readers prune columns and push filters down.
    """

    raw: RawInputs
    run: settings.RunParams = field(default_factory=settings.RunParams)
    materialise: str | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, run: settings.RunParams | None = None,
                    materialise: str | bool | None = None) -> "Layers":
        level = "all" if materialise is True else (materialise or None)
        return cls(RawInputs(spark, root), run or settings.RunParams(), level)

    def _keep(self, layer: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The named layer, which ``build`` plans, stored as ``materialise`` says."""
        if self.materialise in (None, "scoped") or (self.materialise == "log" and layer != "event_log"):
            return build()
        return written(build(), layer)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def _whole_log(self) -> DataFrame:
        if self.materialise not in (None, "scoped"):
            # The whole log reads the landing zone once per adapter: parse it once.
            self.raw._cache["landed_files"] = written(landing.parsed(self.raw.landed_files), "documents")
        return events.event_log(self.raw, self.run)

    @cached_property
    def event_log(self) -> DataFrame:
        return self._keep("event_log", self._whole_log)

    def log_of(self, types: set[str]) -> DataFrame:
        """The events of the given types: a scoped plan, or the whole log."""
        if self.materialise in ("scoped", "tables") and "event_log" not in self.__dict__:
            return events.event_log(self.raw, self.run, types)
        return self.event_log

    @cached_property
    def dim_team(self) -> DataFrame:
        return self._keep("dim_team", lambda: canonical.dim_team(self.log_of({"TEAM_REGISTERED"})))

    @cached_property
    def dim_player(self) -> DataFrame:
        types = {"PLAYER_REGISTERED", *settings.MATCH_EVENT_TYPES}
        return self._keep("dim_player", lambda: canonical.dim_player(self.log_of(types)))

    @cached_property
    def fact_match(self) -> DataFrame:
        return self._keep("fact_match", lambda: canonical.fact_match(self.log_of(set(settings.LIFECYCLE_STAGE))))

    @cached_property
    def fact_match_event(self) -> DataFrame:
        return self._keep("fact_match_event", lambda: canonical.fact_match_event(self.log_of(set(settings.MATCH_EVENT_TYPES))))

    @cached_property
    def group_standings(self) -> DataFrame:
        return self._keep("group_standings", lambda: standings.group_standings(self.fact_match, self.dim_team, self.run.points))

    @cached_property
    def qualification_status(self) -> DataFrame:
        return self._keep("qualification_status", lambda: standings.qualification_status(
            self.group_standings, self.run.qualifying_places))

    @cached_property
    def mart_group_standings(self) -> DataFrame:
        return self._keep("mart_group_standings", lambda: marts.mart_group_standings(self.group_standings))

    @cached_property
    def mart_match_center(self) -> DataFrame:
        return self._keep("mart_match_center", lambda: marts.mart_match_center(self.fact_match, self.dim_team))

    @cached_property
    def mart_team_performance(self) -> DataFrame:
        return self._keep("mart_team_performance", lambda: marts.mart_team_performance(self.group_standings))

    @cached_property
    def source_contribution(self) -> DataFrame:
        return self._keep("source_contribution", lambda: marts.source_contribution(
            self.event_log, self.dim_team, self.fact_match, self.fact_match_event))
