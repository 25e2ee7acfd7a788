"""Raw input tables of a run, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "feed_teams",
    "feed_fixtures",
    "feed_incidents",
    "history_teams",
    "history_players",
    "history_matches",
    "landed_files",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``. Spark prunes columns and pushes
    filters into the scan, so callers just select what they need."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Files of a table that a stream takes at a time. Each batch has fixed costs of
#: many seconds, so a table in many files isn't taken file by file.
FILES_PER_BATCH = 1000


def table_pattern(name: str) -> str:
    """The file name of a table as a pattern, for streams. A table is one file or
    a folder of files, and a stream takes a single file only by a pattern."""
    return f"{name}[.]parquet"


#: Bytes of Parquet, or of shuffled rows, that a task reads at most. A raw row takes
#: some tens of bytes there, the events made of it over a thousand, so Spark's usual
#: 128 MiB, or 64 MiB behind a shuffle, would give a task more rows than it can sort
#: in memory, and leave other cores idle.
BYTES_PER_TASK = 8 << 20


def read_in_small_parts(spark: SparkSession) -> None:
    """Let the session's tasks read ``BYTES_PER_TASK`` at most; a smaller setting stays.

    Behind a shuffle this holds as long as ``spark.sql.shuffle.partitions`` are enough.
    """
    size_of = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        if size_of(spark.conf.get(setting)) > BYTES_PER_TASK:
            spark.conf.set(setting, BYTES_PER_TASK)


@dataclass
class RawInputs:
    """Lazy handles on the raw tables of one input folder."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        read_in_small_parts(self.spark)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def feed_teams(self) -> DataFrame:
        return self.table("feed_teams")

    @property
    def feed_fixtures(self) -> DataFrame:
        return self.table("feed_fixtures")

    @property
    def feed_incidents(self) -> DataFrame:
        return self.table("feed_incidents")

    @property
    def history_teams(self) -> DataFrame:
        return self.table("history_teams")

    @property
    def history_players(self) -> DataFrame:
        return self.table("history_players")

    @property
    def history_matches(self) -> DataFrame:
        return self.table("history_matches")

    @property
    def landed_files(self) -> DataFrame:
        # An object that repeats a key keeps its last value instead of being rejected.
        self.spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        return self.table("landed_files")
