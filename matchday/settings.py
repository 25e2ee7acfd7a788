"""Vocabularies and run parameters shared by every layer.

Values here define results (status words, priorities, prefixes), so they are
kept together and in their natural order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Source priority for survivorship: a lower number is more trusted.
SOURCE_PRIORITY: dict[str, int] = {
    "sample": 0,
    "api_football": 1,
    "football_data": 2,
    "openfootball": 3,
    "history": 4,
}
UNKNOWN_SOURCE_PRIORITY = 999

PROVIDER_SOURCES = ("api_football", "football_data")

# Incident types that describe what happens inside a match.
MATCH_EVENT_TYPES = (
    "MATCH_STARTED",
    "GOAL_SCORED",
    "YELLOW_CARD",
    "RED_CARD",
    "SUBSTITUTION",
    "MATCH_FINISHED",
)

# Every event type the log may hold.
ALLOWED_EVENT_TYPES = (
    "TEAM_REGISTERED",
    "PLAYER_REGISTERED",
    "MATCH_SCHEDULED",
    "MATCH_STARTED",
    "GOAL_SCORED",
    "YELLOW_CARD",
    "RED_CARD",
    "SUBSTITUTION",
    "MATCH_FINISHED",
    "STANDING_UPDATED",
    "TEAM_QUALIFIED",
    "TEAM_ELIMINATED",
    "BRACKET_UPDATED",
)

# Lifecycle stage of each match event type used when folding matches.
LIFECYCLE_STAGE = {"MATCH_SCHEDULED": 0, "MATCH_STARTED": 1, "MATCH_FINISHED": 2}

# Raw status words (after strip and upper-case) for each canonical status.
STATUS_WORDS: dict[str, tuple[str, ...]] = {
    "FINISHED": ("FT", "AET", "PEN", "FINISHED", "MATCH FINISHED", "COMPLETED"),
    "SCHEDULED": ("NS", "TIMED", "SCHEDULED", "NOT STARTED"),
    "LIVE": ("1H", "2H", "HT", "LIVE", "IN_PLAY", "ET", "BT", "INT"),
    "POSTPONED": ("PST", "POSTPONED"),
    "CANCELLED": ("CANC", "CANCELLED", "ABD", "ABANDONED", "SUSPENDED"),
}
CANONICAL_STATUSES = ("SCHEDULED", "LIVE", "FINISHED", "POSTPONED", "CANCELLED", "UNKNOWN")

# Statuses that count a match as played for standings.
FINISHED_EQUIVALENT = ("FINISHED", "FT", "AET", "PEN", "COMPLETED")

# Group ids (stripped, lower-cased) that mean "no group".
MEANINGLESS_GROUP_IDS = ("", "none", "nan", "null", "n/a", "not applicable")

# Id namespaces of the providers.
API_FOOTBALL_TEAM_PREFIX = "API_FOOTBALL_TEAM_"
API_FOOTBALL_MATCH_PREFIX = "API_FOOTBALL_MATCH_"
API_FOOTBALL_PLAYER_PREFIX = "API_FOOTBALL_PLAYER_"
API_FOOTBALL_EVENT_PREFIX = "API_FOOTBALL_EVENT_"
FOOTBALL_DATA_TEAM_PREFIX = "FOOTBALL_DATA_TEAM_"
FOOTBALL_DATA_MATCH_PREFIX = "FOOTBALL_DATA_MATCH_"
SOURCE_TEAM_PREFIX = {"api_football": API_FOOTBALL_TEAM_PREFIX, "football_data": FOOTBALL_DATA_TEAM_PREFIX}
SOURCE_MATCH_PREFIX = {"api_football": API_FOOTBALL_MATCH_PREFIX, "football_data": FOOTBALL_DATA_MATCH_PREFIX}

SCHEMA_VERSION = "1.0"


@dataclass(frozen=True)
class PointsRules:
    """Points awarded per result in a group table."""

    win: int = 3
    draw: int = 1
    loss: int = 0


@dataclass(frozen=True)
class RunParams:
    """Parameters of one batch run. Fixed defaults keep reruns repeatable."""

    batch_id: str = "batch-000001"
    ingestion_timestamp: str = "2026-01-01T00:00:00+00:00"
    sample_tournament_id: str = "SAMPLE-CUP-2026"
    sample_competition_name: str = "Sample Cup 2026"
    sample_competition_year: int = 2026
    host_names: tuple[str, ...] = ("Norvania", "Caldera Union", "Estmark")
    points: PointsRules = field(default_factory=PointsRules)
    qualifying_places: int = 2


DEFAULT_RUN = RunParams()
