"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

These are the entry points a scheduler or notebook calls. Each reads the
raw Parquet tables under ``root``, composes the plans of
:mod:`matchday.plans`, and returns the result DataFrame without collecting
it. Parameters keep their documented defaults; call the plan functions
directly to pass others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.plans import (analysis, cleansing, crosswalk, events, incident_reports, ledger, marts, providers, published, quality,
                            refresh, serving, standings)
from matchday.plans.layers import Layers
from matchday.sources import files, landing
from matchday.streaming import documents, incidents
from matchday.sources.tables import RawInputs


def _layers(spark: SparkSession, root: str) -> Layers:
    """Layers for one job, planned anew: each canonical table is built from a
    log scoped to the event types it reads."""
    return Layers.from_folder(spark, root, materialise="scoped")


def _whole(spark: SparkSession, root: str) -> Layers:
    """Layers for a job that reads many of them: the whole log and every layer are written once."""
    return Layers.from_folder(spark, root, materialise="all")


def _serving(spark: SparkSession, root: str) -> published.PublishedLayers:
    """The tables last published for this input, which read queries use. One
    that no run has published is built and published when a query needs it."""
    return published.PublishedLayers.from_folder(spark, root, materialise="tables")


def _raw(spark: SparkSession, root: str) -> RawInputs:
    return RawInputs(spark, root)


def _published(layers: Layers, table: str) -> DataFrame:
    """Write a layer as its published table (replacing it) and return the table read back."""
    attr = refresh.LAYER_OF[table]
    return published.publish(layers, attr, getattr(layers, attr))


# ------------------------------------------------------------ cleansing

def clean_strings(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.clean_strings(_raw(spark, root).feed_teams)


def lenient_ints(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.lenient_ints(_raw(spark, root).history_matches)


def namespace_ids(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.namespace_ids(_raw(spark, root).feed_fixtures)


def canonical_status(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.canonical_status_counts(_raw(spark, root).feed_fixtures)


def extract_year(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.extract_year(_raw(spark, root).history_matches)


def split_round(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.split_round(_raw(spark, root).landed_files)


def match_winner(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.match_winner(_raw(spark, root).history_matches)


def canonical_int_like(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.canonical_int_like(_raw(spark, root).history_matches)


def required_field_violations(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.required_field_violations(_raw(spark, root).feed_teams)


def duplicate_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.duplicate_key_violations(_raw(spark, root).feed_fixtures)


def enforce_contract(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.enforce_contract(_raw(spark, root).feed_fixtures)


# ------------------------------------------------------------ landing zone

def scan_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Schedule team records; documents that are not arrays are logged by path."""
    landed = _raw(spark, root).landed_files
    landing.report_schedule_team_errors(landed)
    return landing.schedule_team_records(landed)


def scan_json_wrapped(spark: SparkSession, root: str) -> DataFrame:
    return landing.schedule_match_records(_raw(spark, root).landed_files)


def scan_raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    return landing.raw_payloads(_raw(spark, root).landed_files)


def safe_nested_extract(spark: SparkSession, root: str) -> DataFrame:
    return landing.nested_elements(_raw(spark, root).landed_files)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return landing.file_inventory(_raw(spark, root).landed_files, "landing/schedule")


# ------------------------------------------------------------ providers

def provider_a_group_lookup(spark: SparkSession, root: str) -> DataFrame:
    return providers.provider_a_group_lookup(_raw(spark, root).landed_files)


def provider_a_teams(spark: SparkSession, root: str) -> DataFrame:
    return providers.provider_a_teams(_raw(spark, root).landed_files)


def provider_a_matches(spark: SparkSession, root: str) -> DataFrame:
    return providers.provider_a_matches(_raw(spark, root).landed_files)


def provider_a_events(spark: SparkSession, root: str) -> DataFrame:
    return providers.provider_a_events(_raw(spark, root).landed_files)


def provider_b_group_lookup(spark: SparkSession, root: str) -> DataFrame:
    return providers.provider_b_group_lookup(_raw(spark, root).landed_files)


def provider_b_teams(spark: SparkSession, root: str) -> DataFrame:
    return providers.provider_b_teams(_raw(spark, root).landed_files)


def provider_b_matches(spark: SparkSession, root: str) -> DataFrame:
    return providers.provider_b_matches(_raw(spark, root).landed_files)


def normalization_audit(spark: SparkSession, root: str) -> DataFrame:
    return providers.normalization_audit(_raw(spark, root).landed_files)


# ------------------------------------------------------------ event log

def flat_feed_events(spark: SparkSession, root: str) -> DataFrame:
    return events.flat_feed_events(_raw(spark, root))


def schedule_team_events(spark: SparkSession, root: str) -> DataFrame:
    return events.schedule_team_events(_raw(spark, root).landed_files)


def schedule_match_events(spark: SparkSession, root: str) -> DataFrame:
    return events.schedule_match_events(_raw(spark, root).landed_files)


def history_team_events(spark: SparkSession, root: str) -> DataFrame:
    return events.history_team_events(_raw(spark, root).history_teams)


def history_player_events(spark: SparkSession, root: str) -> DataFrame:
    return events.history_player_events(_raw(spark, root).history_players)


def history_match_events(spark: SparkSession, root: str) -> DataFrame:
    return events.history_match_events(_raw(spark, root).history_matches)


def provider_record_events(spark: SparkSession, root: str) -> DataFrame:
    return events.provider_record_events(_raw(spark, root).landed_files)


def route_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return events.route_lifecycle(_raw(spark, root).landed_files)


def event_log(spark: SparkSession, root: str) -> DataFrame:
    return _published(Layers.from_folder(spark, root), "event_log")


def source_ingestion_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger.source_ingestion_ledger(_raw(spark, root))


# ------------------------------------------------------------ canonical and state

def dim_team(spark: SparkSession, root: str) -> DataFrame:
    return _published(_layers(spark, root), "dim_team")


def dim_player(spark: SparkSession, root: str) -> DataFrame:
    return _published(_layers(spark, root), "dim_player")


def fact_match(spark: SparkSession, root: str) -> DataFrame:
    return _published(_layers(spark, root), "fact_match")


def fact_match_event(spark: SparkSession, root: str) -> DataFrame:
    return _published(_layers(spark, root), "fact_match_event")


def group_matches(spark: SparkSession, root: str) -> DataFrame:
    return standings.group_matches(_layers(spark, root).fact_match)


def finished_group_matches(spark: SparkSession, root: str) -> DataFrame:
    return standings.finished_group_matches(_layers(spark, root).fact_match)


def group_participants(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return standings.group_participants(layers.fact_match, layers.dim_team)


def group_standings(spark: SparkSession, root: str) -> DataFrame:
    return _published(_layers(spark, root), "state_group_standings")


def qualification_status(spark: SparkSession, root: str) -> DataFrame:
    return _published(_layers(spark, root), "state_qualification_status")


# ------------------------------------------------------------ marts and reports

def mart_group_standings(spark: SparkSession, root: str) -> DataFrame:
    return _published(_layers(spark, root), "mart_group_standings")


def mart_match_center(spark: SparkSession, root: str) -> DataFrame:
    return _published(_layers(spark, root), "mart_match_center")


def mart_team_performance(spark: SparkSession, root: str) -> DataFrame:
    return _published(_layers(spark, root), "mart_team_performance")


def source_contribution(spark: SparkSession, root: str) -> DataFrame:
    return _published(_whole(spark, root), "source_contribution_report")


def source_contribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """The contribution report as a view for the dashboard."""
    df = _serving(spark, root).source_contribution
    df.createOrReplaceTempView("source_contribution_summary")
    return spark.table("source_contribution_summary")


def tournament_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.tournament_summary(_layers(spark, root).group_standings)


# ------------------------------------------------------------ quality

def _check(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        layers = Layers.from_folder(spark, root, materialise="log")
        checks = quality.check_queries(layers, lambda: ledger.source_ingestion_ledger(layers.raw, layers.run))
        return checks[name]()
    job.__name__ = name
    job.__doc__ = f"Violations of the {name.replace('_', ' ')} rule."
    return job


def required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required columns that the tables last published for this input lack."""
    return quality.required_columns(spark, {table: published.stored(spark, root, table) for table in quality.REQUIRED_COLUMNS})


event_id_unique = _check("event_id_unique")
event_type_valid = _check("event_type_valid")
match_id_present_for_match_events = _check("match_id_present_for_match_events")
team_id_exists_when_needed = _check("team_id_exists_when_needed")
match_has_two_different_teams = _check("match_has_two_different_teams")
scores_non_negative = _check("scores_non_negative")
points_formula_correct = _check("points_formula_correct")
goal_difference_correct = _check("goal_difference_correct")
finished_group_match_contributes_two_team_rows = _check("finished_group_match_contributes_two_team_rows")
group_not_mixed_across_tournament_years = _check("group_not_mixed_across_tournament_years")
api_matches_have_source_name = _check("api_matches_have_source_name")
api_matches_have_source_entity_id = _check("api_matches_have_source_entity_id")
api_matches_have_canonical_status = _check("api_matches_have_canonical_status")
api_finished_matches_have_non_negative_scores = _check("api_finished_matches_have_non_negative_scores")
api_team_ids_are_source_prefixed = _check("api_team_ids_are_source_prefixed")
api_match_ids_are_source_prefixed = _check("api_match_ids_are_source_prefixed")
api_normalization_did_not_fail_run = _check("api_normalization_did_not_fail_run")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Run every check and write the report (also when checks fail)."""
    layers = _whole(spark, root)
    return published.publish(layers, "quality_report", published.checked(layers))


def quality_gate(spark: SparkSession, root: str, enforce: bool = False) -> DataFrame:
    """The failed checks, after the report is written. With ``enforce`` they
    raise :class:`matchday.plans.quality.QualityGateError`, which names them."""
    failed = quality.quality_gate(quality_report(spark, root))
    if enforce:
        quality.enforce_gate([(row["check_name"], row["violation_count"]) for row in failed.collect()])
    return failed


def latest_quality_status(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of the saved quality report, and row counts of the published tables."""
    layers = _serving(spark, root)
    return refresh.quality_status(layers, layers.totals)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Final counts of the published tables and the saved quality report."""
    layers = _serving(spark, root)
    return refresh.run_summary(layers, layers.totals)


def serving_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts for a dashboard, from what a full refresh has published; nothing is rebuilt."""
    return published.serving_summary(spark, root)


# ------------------------------------------------------------ serving

def dynamic_filter(spark: SparkSession, root: str) -> DataFrame:
    return serving.dynamic_filter(_serving(spark, root).fact_match,
                                  {"competition_year": "2026.0", "status": "FINISHED", "no_such_column": "x"})


def tournament_catalog(spark: SparkSession, root: str) -> DataFrame:
    return serving.tournament_catalog(_serving(spark, root).fact_match)


def standings_query(spark: SparkSession, root: str) -> DataFrame:
    return serving.standings_query(_serving(spark, root).mart_group_standings)


def matches_query(spark: SparkSession, root: str) -> DataFrame:
    return serving.matches_query(_serving(spark, root).mart_match_center)


def match_detail(spark: SparkSession, root: str) -> DataFrame:
    return serving.match_detail(_serving(spark, root).mart_match_center, "FX00-0000001")


def teams_query(spark: SparkSession, root: str) -> DataFrame:
    layers = _serving(spark, root)
    return serving.teams_query(layers.mart_team_performance, layers.dim_team)


def team_profile(spark: SparkSession, root: str) -> DataFrame:
    layers = _serving(spark, root)
    return serving.team_profile(layers.dim_team, layers.mart_team_performance, layers.fact_match)


def tournament_kpis(spark: SparkSession, root: str) -> DataFrame:
    layers = _serving(spark, root)
    return serving.tournament_kpis(layers.mart_match_center, layers.mart_group_standings, layers.totals.failed_checks)


def matches_by_status(spark: SparkSession, root: str) -> DataFrame:
    return serving.matches_by_status(_serving(spark, root).mart_match_center)


def standings_board(spark: SparkSession, root: str) -> DataFrame:
    return serving.standings_board(_serving(spark, root).mart_group_standings, group_id="All")


def fixture_list(spark: SparkSession, root: str) -> DataFrame:
    return serving.fixture_list(_serving(spark, root).mart_match_center, group_id="All", team_id="All")


def team_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return serving.team_leaderboard(_serving(spark, root).mart_team_performance, team_id="All")


def tournament_options(spark: SparkSession, root: str) -> DataFrame:
    return serving.tournament_options(_serving(spark, root).mart_group_standings)


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    return serving.facet_values(_serving(spark, root).mart_match_center, "group_id")


# ------------------------------------------------------------ files and publishing

def _export(spark: SparkSession, name: str) -> str:
    return f"{refresh.default_target(spark)}/exports/{name}"


def scan_csv(spark: SparkSession, root: str) -> DataFrame:
    return files.scan_csv(_raw(spark, root).history_matches, _export(spark, "history_matches_csv"))


def sink_csv(spark: SparkSession, root: str) -> DataFrame:
    return files.sink_csv(Layers.from_folder(spark, root).event_log, _export(spark, "event_log_csv"))


def sink_json(spark: SparkSession, root: str) -> DataFrame:
    return files.sink_json(quality_report(spark, root), _export(spark, "quality_report_json"))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.full_refresh(spark, root)


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    return refresh.publish_tables(spark, root)


def read_published_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish fact_match, then read it back from the catalog by name."""
    _published(_layers(spark, root), "fact_match")
    return refresh.read_published_table(spark, "fact_match", refresh.input_namespaces(root))


def per_source_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.per_source_refresh(spark, root, "history")


def fact_match_upsert(spark: SparkSession, root: str) -> DataFrame:
    return refresh.fact_match_upsert(spark, root)


def streaming_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    return incidents.streaming_event_ingest(spark, root)


def landed_documents_stream(spark: SparkSession, root: str) -> DataFrame:
    return documents.landed_documents_stream(spark, root)


def live_standings_stream(spark: SparkSession, root: str) -> DataFrame:
    return incidents.live_standings_stream(spark, root)


# ------------------------------------------------------------ extensions

def head_to_head_standings(spark: SparkSession, root: str) -> DataFrame:
    layers = _serving(spark, root)
    return analysis.head_to_head_standings(layers.fact_match, layers.dim_team, _final_incidents(layers.raw))


def team_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    layers = _serving(spark, root)
    return crosswalk.team_crosswalk(layers.dim_team, crosswalk.registrations(layers.raw))


def crosswalk_standings(spark: SparkSession, root: str) -> DataFrame:
    layers = _serving(spark, root)
    matches = crosswalk.canonical_matches(layers.fact_match, crosswalk.registrations(layers.raw))
    return standings.group_standings(matches, layers.dim_team)


def standings_history(spark: SparkSession, root: str) -> DataFrame:
    layers = _serving(spark, root)
    return standings.standings_history(layers.fact_match, layers.dim_team)


def _final_incidents(raw: RawInputs) -> DataFrame:
    return incident_reports.final_incidents(incidents.latest_versions(raw.feed_incidents),
                                            providers.provider_a_events(raw.landed_files))


def fair_play_table(spark: SparkSession, root: str) -> DataFrame:
    layers = _serving(spark, root)
    return incident_reports.fair_play_table(_final_incidents(layers.raw), layers.fact_match, layers.dim_team)


def player_performance(spark: SparkSession, root: str) -> DataFrame:
    layers = _serving(spark, root)
    return incident_reports.player_performance(_final_incidents(layers.raw), layers.fact_match, layers.dim_player)


def score_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    layers = _serving(spark, root)
    return incident_reports.score_reconciliation(_final_incidents(layers.raw), layers.fact_match)


def approx_source_contribution(spark: SparkSession, root: str) -> DataFrame:
    layers = _serving(spark, root)
    return analysis.approx_source_contribution(layers.event_log, layers.dim_team, layers.fact_match,
                                               layers.fact_match_event)

