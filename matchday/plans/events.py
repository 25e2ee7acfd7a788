"""Source adapters that turn every input into event-log rows, and the log.

Each adapter is one projection through :func:`to_events`; the event log is
their ``unionByName``. Nothing is deduplicated: the log keeps every row,
which is what makes it replayable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday import settings
from matchday.functions import text
from matchday.functions import variant as V
from matchday.operators.envelope import ENVELOPE_COLUMNS, to_events
from matchday.plans import providers
from matchday.sources import landing
from matchday.sources.tables import RawInputs

def _null():
    return F.lit(None).cast("string")
SAMPLE, SCHEDULE, HISTORY = "sample", "openfootball", "history"

SOURCE_NAMES = ("sample", "openfootball", "history", "api_football", "football_data")


def _all_columns(df: DataFrame, *drop: str) -> dict:
    return {c: F.col(c) for c in df.columns if c not in drop}


# --------------------------------------------------------------------------
# Flat feed
# --------------------------------------------------------------------------

def feed_team_events(teams: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    payload = _all_columns(teams)
    payload["source_name"] = F.lit(SAMPLE)
    return to_events(teams, source_name=SAMPLE, event_type="TEAM_REGISTERED", entity_type="TEAM",
                     entity_id=F.col("team_id"), team_id="team_id", payload=payload,
                     source_timestamp="source_timestamp", run=run)


def feed_fixture_events(fixtures: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    payload = _all_columns(fixtures)
    payload.update({
        "tournament_id": F.lit(run.sample_tournament_id),
        "competition_name": F.lit(run.sample_competition_name),
        "competition_year": F.lit(run.sample_competition_year),
        "source_name": F.lit(SAMPLE),
    })
    return to_events(fixtures, source_name=SAMPLE, event_type="MATCH_SCHEDULED", entity_type="MATCH",
                     entity_id=F.col("match_id"), match_id="match_id", payload=payload,
                     source_timestamp="source_timestamp", run=run)


def feed_incident_events(incidents: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    payload = _all_columns(incidents, "received_at")
    payload["source_name"] = F.lit(SAMPLE)
    return to_events(incidents, source_name=SAMPLE, event_type=F.col("event_type"),
                     entity_type="MATCH_EVENT", entity_id=F.col("source_event_id"),
                     match_id="match_id", team_id="team_id",
                     player_id="player_id", payload=payload,
                     source_timestamp="source_timestamp", run=run)


def flat_feed_events(raw: RawInputs, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    return (feed_team_events(raw.feed_teams, run)
            .unionByName(feed_fixture_events(raw.feed_fixtures, run))
            .unionByName(feed_incident_events(raw.feed_incidents, run)))


# --------------------------------------------------------------------------
# Schedule source
# --------------------------------------------------------------------------

def schedule_team_events(landed: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    rows = landing.schedule_team_records(landed, keep_element=True)
    code, name = F.col("fifa_code"), F.col("name")
    team_key = (F.when(code.isNotNull() & (code != ""), code)
                .when(name.isNotNull(), name).otherwise(F.lit("None")))
    element = F.col("element")
    group = (F.when(~V.present(element, "group"), F.lit(""))
             .when(V.json_null(element, "group"), F.lit("None"))
             .otherwise(F.replace(F.col("group"), F.lit("Group "), F.lit(""))))
    payload = {
        "team_id": team_key,
        "team_name": name,
        "country_code": code,
        "confederation": F.col("confed"),
        "group_id": group,
        "is_host": F.coalesce(name.isin(*run.host_names), F.lit(False)),
        "source_name": F.lit(SCHEDULE),
    }
    return to_events(rows, source_name=SCHEDULE, event_type="TEAM_REGISTERED", entity_type="TEAM",
                     entity_id=team_key, team_id=team_key, payload=payload, run=run)


def schedule_match_events(landed: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    rows = landing.schedule_match_records(landed)
    edition = F.element_at(F.split(F.col("path"), "/"), -2)
    match_key = F.concat(F.lit("OF-"), edition, F.lit("-"), F.format_string("%03d", F.col("position")))
    stripped_group = F.replace(F.col("group"), F.lit("Group "), F.lit(""))
    payload = {
        "match_id": match_key,
        "home_team_id": F.col("team1"),
        "away_team_id": F.col("team2"),
        "stadium": F.col("ground"),
        "host_city": F.col("ground"),
        "stage": F.col("round"),
        "group_id": F.when(stripped_group != "", stripped_group),
        "match_date": F.col("date"),
        "status": F.lit("SCHEDULED"),
        "tournament_id": F.concat(F.lit("OPENFOOTBALL-"), edition),
        "competition_name": F.col("name"),
        "competition_year": text.extract_year(F.col("name")),
        "source_name": F.lit(SCHEDULE),
    }
    return to_events(rows, source_name=SCHEDULE, event_type="MATCH_SCHEDULED", entity_type="MATCH",
                     entity_id=match_key, match_id=match_key, payload=payload,
                     source_timestamp="date", run=run)


# --------------------------------------------------------------------------
# Curated history
# --------------------------------------------------------------------------

def history_team_events(teams: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    payload = {
        "team_id": F.col("team_id"),
        "team_name": F.col("team_name"),
        "country_code": F.col("team_code"),
        "confederation": F.col("confederation_code"),
        "group_id": _null(),
        "is_host": F.lit(False),
        "source_name": F.lit(HISTORY),
    }
    return to_events(teams, source_name=HISTORY, event_type="TEAM_REGISTERED", entity_type="TEAM",
                     entity_id=F.col("team_id"), team_id="team_id", payload=payload, run=run)


# Position named by each flag, in the order the flags are tested.
POSITION_FLAGS = (("goal_keeper", "Goalkeeper"), ("defender", "Defender"),
                  ("midfielder", "Midfielder"), ("forward", "Forward"))


def history_player_events(players: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    position = None
    for flag, label in POSITION_FLAGS:
        cond = F.col(flag) == 1
        position = F.when(cond, F.lit(label)) if position is None else position.when(cond, F.lit(label))
    given, family = F.col("given_name"), F.col("family_name")
    name = text.strip(F.concat_ws(" ", F.when(given != "", given), F.when(family != "", family)))
    payload = {
        "player_id": F.col("player_id"),
        "player_name": name,
        "team_id": _null(),
        "position": position,
        "shirt_number": F.lit(None).cast("int"),
        "birth_date": F.col("birth_date"),
        "club": _null(),
        "source_name": F.lit(HISTORY),
    }
    return to_events(players, source_name=HISTORY, event_type="PLAYER_REGISTERED", entity_type="PLAYER",
                     entity_id=F.col("player_id"), player_id="player_id", payload=payload,
                     source_timestamp="birth_date", run=run)


def history_sides(df: DataFrame) -> DataFrame:
    """Add home/away sides (code, else id), lenient scores and the winner."""
    def side(code: str, ident: str):
        return F.when(text.strip(F.col(code)) != "", F.col(code)).otherwise(F.col(ident))
    hs, as_ = text.lenient_int("home_team_score"), text.lenient_int("away_team_score")
    home, away = side("home_team_code", "home_team_id"), side("away_team_code", "away_team_id")
    staged = df.select("*", home.alias("_home"), away.alias("_away"), hs.alias("_hs"), as_.alias("_as"),
                       text.extract_year("tournament_name", "tournament_id").alias("_year"))
    winner = text.null_if_sentinel(
        text.strip(text.match_winner(F.col("_hs"), F.col("_as"), F.col("_home"), F.col("_away"))), ("none", "nan"))
    return staged.select("*", winner.alias("_winner"))


def history_match_events(matches: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    """Two events per result, built from one scan of the table."""
    df = history_sides(matches)
    scheduled = {
        "match_id": F.col("match_id"),
        "home_team_id": F.col("_home"),
        "away_team_id": F.col("_away"),
        "stadium": F.col("stadium_name"),
        "host_city": F.col("city_name"),
        "stage": F.col("stage_name"),
        "group_id": F.col("group_name"),
        "match_date": F.col("match_date"),
        "status": F.lit("FINISHED"),
        "home_score": F.col("_hs"),
        "away_score": F.col("_as"),
        "winner_team_id": F.col("_winner"),
        "tournament_id": F.col("tournament_id"),
        "competition_name": F.col("tournament_name"),
        "competition_year": F.col("_year"),
        "source_name": F.lit(HISTORY),
    }
    finished = {
        "match_id": F.col("match_id"),
        "event_minute": F.lit(90),
        "event_detail": F.col("score"),
        "home_score": F.col("_hs"),
        "away_score": F.col("_as"),
        "winner_team_id": F.col("_winner"),
        "source_name": F.lit(HISTORY),
    }
    fan = F.explode(F.array(
        F.struct(F.lit("MATCH_SCHEDULED").alias("event_type"), F.lit("MATCH").alias("entity_type"),
                 F.col("match_id").alias("entity_id"), text.payload_json(scheduled).alias("payload")),
        F.struct(F.lit("MATCH_FINISHED").alias("event_type"), F.lit("MATCH_EVENT").alias("entity_type"),
                 F.concat(F.col("match_id"), F.lit("-finished")).alias("entity_id"),
                 text.payload_json(finished).alias("payload")),
    )).alias("ev")
    rows = df.select("match_id", "match_date", fan)
    return _with_payload(rows, run)


def _with_payload(rows: DataFrame, run: settings.RunParams) -> DataFrame:
    ev = F.col("ev")
    src = F.lit(HISTORY)
    return rows.select(
        F.concat(src, F.lit(":"), ev["event_type"], F.lit(":"), ev["entity_id"]).alias("event_id"),
        src.alias("source_name"),
        ev["event_type"].alias("event_type"),
        ev["entity_type"].alias("entity_type"),
        ev["entity_id"].alias("entity_id"),
        text.clean_ref(F.col("match_id")).alias("match_id"),
        _null().alias("team_id"),
        _null().alias("player_id"),
        ev["payload"].alias("payload_json"),
        text.clean_ref(F.col("match_date")).alias("source_timestamp"),
        F.lit(run.ingestion_timestamp).alias("ingestion_timestamp"),
        F.lit(run.batch_id).alias("batch_id"),
        F.lit(settings.SCHEMA_VERSION).alias("schema_version"),
        F.lit(True).alias("is_valid"),
        _null().alias("error_reason"),
    )


def history_events(raw: RawInputs, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    return (history_team_events(raw.history_teams, run)
            .unionByName(history_player_events(raw.history_players, run))
            .unionByName(history_match_events(raw.history_matches, run)))


# --------------------------------------------------------------------------
# Providers
# --------------------------------------------------------------------------

def provider_team_events(landed: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    return to_events(providers.standard_teams(landed, run), source_name=F.col("source_name"),
                     event_type="TEAM_REGISTERED", entity_type="TEAM", entity_id=F.col("team_id"), team_id="team_id",
                     payload={c: F.col(c) for c in providers.STANDARD_TEAM_COLUMNS}, run=run)


def provider_incident_events(landed: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    return to_events(providers.standard_events(landed), source_name=F.col("source_name"),
                     event_type=F.col("event_type"), entity_type="MATCH_EVENT", entity_id=F.col("event_id"),
                     match_id="match_id", team_id="team_id", player_id="player_id",
                     payload={c: F.col(c) for c in providers.STANDARD_EVENT_COLUMNS}, run=run)


def provider_record_events(landed: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    return provider_team_events(landed, run).unionByName(provider_incident_events(landed, run))


def route_lifecycle(landed: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    matches = providers.standard_matches(landed)
    status = F.col("status")
    event_type = (F.when(status == "LIVE", F.lit("MATCH_STARTED"))
                  .when(status == "FINISHED", F.lit("MATCH_FINISHED"))
                  .otherwise(F.lit("MATCH_SCHEDULED")))
    return to_events(matches, source_name=F.col("source_name"), event_type=event_type,
                     entity_type="MATCH", entity_id=F.col("match_id"), match_id="match_id",
                     payload={c: F.col(c) for c in providers.STANDARD_MATCH_COLUMNS},
                     source_timestamp="match_date", run=run)


def provider_events(landed: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    return provider_record_events(landed, run).unionByName(route_lifecycle(landed, run))


def schedule_events(landed: DataFrame, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    return schedule_team_events(landed, run).unionByName(schedule_match_events(landed, run))


# --------------------------------------------------------------------------
# The log
# --------------------------------------------------------------------------

def source_events(raw: RawInputs, source_name: str, run: settings.RunParams = settings.DEFAULT_RUN) -> DataFrame:
    """Events of one source only (used to refresh one source's part of the log)."""
    if source_name == SAMPLE:
        return flat_feed_events(raw, run)
    if source_name == SCHEDULE:
        return schedule_events(raw.landed_files, run)
    if source_name == HISTORY:
        return history_events(raw, run)
    if source_name in settings.PROVIDER_SOURCES:
        return provider_events(raw.landed_files, run).where(F.col("source_name") == source_name)
    raise ValueError(f"unknown source: {source_name}")


# Event types each adapter can emit; a log restricted to some types only
# plans the adapters that can produce them.
_ANY = None
ADAPTER_TYPES = {
    "feed_teams": {"TEAM_REGISTERED"},
    "feed_fixtures": {"MATCH_SCHEDULED"},
    "feed_incidents": _ANY,
    "schedule_teams": {"TEAM_REGISTERED"},
    "schedule_matches": {"MATCH_SCHEDULED"},
    "history_teams": {"TEAM_REGISTERED"},
    "history_players": {"PLAYER_REGISTERED"},
    "history_matches": {"MATCH_SCHEDULED", "MATCH_FINISHED"},
    "provider_teams": {"TEAM_REGISTERED"},
    "provider_incidents": {"GOAL_SCORED", "YELLOW_CARD", "RED_CARD", "SUBSTITUTION"},
    "provider_lifecycle": {"MATCH_SCHEDULED", "MATCH_STARTED", "MATCH_FINISHED"},
}


def _adapter(name: str, raw: RawInputs, run: settings.RunParams) -> DataFrame:
    landed = raw.landed_files if name.startswith(("schedule", "provider")) else None
    if name == "feed_teams":
        return feed_team_events(raw.feed_teams, run)
    if name == "feed_fixtures":
        return feed_fixture_events(raw.feed_fixtures, run)
    if name == "feed_incidents":
        return feed_incident_events(raw.feed_incidents, run)
    if name == "schedule_teams":
        return schedule_team_events(landed, run)
    if name == "schedule_matches":
        return schedule_match_events(landed, run)
    if name == "history_teams":
        return history_team_events(raw.history_teams, run)
    if name == "history_players":
        return history_player_events(raw.history_players, run)
    if name == "history_matches":
        return history_match_events(raw.history_matches, run)
    if name == "provider_teams":
        return provider_team_events(landed, run)
    if name == "provider_incidents":
        return provider_incident_events(landed, run)
    return route_lifecycle(landed, run)


def event_log(raw: RawInputs, run: settings.RunParams = settings.DEFAULT_RUN,
              types: set[str] | None = None) -> DataFrame:
    """Union of every source's events, every row kept.

    With ``types`` the log holds only those event types: adapters that cannot
    emit them are left out of the plan, and the type filter is pushed into
    the others (down to the incident scan), so a consumer of team
    registrations never reads the incidents.
    """
    if types is None:
        return (flat_feed_events(raw, run)
                .unionByName(schedule_events(raw.landed_files, run))
                .unionByName(history_events(raw, run))
                .unionByName(provider_events(raw.landed_files, run))
                .select(*ENVELOPE_COLUMNS))
    wanted = set(types)
    parts = [_adapter(name, raw, run) for name, emits in ADAPTER_TYPES.items()
             if emits is _ANY or emits & wanted]
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    return log.where(F.col("event_type").isin(*sorted(wanted))).select(*ENVELOPE_COLUMNS)
