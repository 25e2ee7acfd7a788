"""Data-quality rules over the published layers.

Every rule is a query that returns its violating rows, so a failure can be
inspected, not just counted. The report runs all rules as one Spark job (a
union of one-row counts) and brings back only the 23-row summary.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import settings
from matchday.functions import text
from matchday.operators.envelope import ENVELOPE_COLUMNS
from matchday.plans.canonical import DIM_TEAM_SCHEMA, FACT_MATCH_COLUMNS, FACT_MATCH_EVENT_COLUMNS
from matchday.plans.marts import SOURCE_CONTRIBUTION_COUNTS
from matchday.plans.standings import GROUP_KEY, STANDINGS_COLUMNS

# Columns each published table must carry.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "event_log": ENVELOPE_COLUMNS,
    "dim_team": [f.name for f in DIM_TEAM_SCHEMA.fields],
    "fact_match": FACT_MATCH_COLUMNS,
    "fact_match_event": FACT_MATCH_EVENT_COLUMNS,
    "source_contribution_report": ["source_name", *SOURCE_CONTRIBUTION_COUNTS],
    "state_group_standings": STANDINGS_COLUMNS,
}

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("violation_count", T.LongType()),
    T.StructField("detail", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_checks", T.LongType()),
    T.StructField("passed_checks", T.LongType()),
    T.StructField("failed_checks", T.LongType()),
])


class QualityGateError(RuntimeError):
    """Raised after the report is written when any check failed."""


def _provider_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("source_name").isin(*settings.PROVIDER_SOURCES))


def required_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column) pairs missing from each table's schema; reads no data."""
    missing = [(name, col) for name, cols in REQUIRED_COLUMNS.items()
               for col in cols if col not in tables[name].columns]
    return spark.createDataFrame(missing, "table_name string, missing_column string")


def event_id_unique(log: DataFrame) -> DataFrame:
    return (log.groupBy("event_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def event_type_valid(log: DataFrame) -> DataFrame:
    bad = ~F.coalesce(F.col("event_type").isin(*settings.ALLOWED_EVENT_TYPES), F.lit(False))
    return log.where(bad).groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))


def match_id_present_for_match_events(events: DataFrame) -> DataFrame:
    return (events.where(F.col("event_type").isin(*settings.MATCH_EVENT_TYPES) & F.col("match_id").isNull())
            .select("event_id", "event_type"))


def team_id_exists_when_needed(events: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Distinct incident team ids absent from dim_team. Written as a left join
    on the dimension's key (one row per team id) and a null test, which keeps
    the optimizer from copying the dimension into every source branch of an
    unmaterialised log, as it does when pushing an anti join down."""
    teams = events.where(F.col("team_id").isNotNull()).select("team_id").distinct()
    known = dim_team.select(F.col("team_id").alias("_known")).where(F.col("_known").isNotNull())
    return (teams.join(known, F.col("team_id") == F.col("_known"), "left")
            .where(F.col("_known").isNull()).select("team_id"))


def match_has_two_different_teams(matches: DataFrame) -> DataFrame:
    return (matches.where(F.col("home_team_id").isNotNull() & (F.col("home_team_id") == F.col("away_team_id")))
            .select("match_id", "home_team_id", "away_team_id"))


def scores_non_negative(matches: DataFrame) -> DataFrame:
    both = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    return (matches.where(both & ((F.col("home_score") < 0) | (F.col("away_score") < 0)))
            .select("match_id", "home_score", "away_score"))


def points_formula_correct(standings: DataFrame, rules: settings.PointsRules = settings.PointsRules()) -> DataFrame:
    expected = F.col("wins") * rules.win + F.col("draws") * rules.draw + F.col("losses") * rules.loss
    return (standings.withColumn("expected_points", expected.cast("bigint"))
            .where(~F.col("points").eqNullSafe(F.col("expected_points")) | F.col("points").isNull())
            .select(*GROUP_KEY, "team_id", "points", "expected_points"))


def goal_difference_correct(standings: DataFrame) -> DataFrame:
    expected = F.col("goals_for") - F.col("goals_against")
    return (standings.where(~F.col("goal_difference").eqNullSafe(expected) | F.col("goal_difference").isNull())
            .select(*GROUP_KEY, "team_id", "goal_difference"))


def finished_group_match_contributes_two_team_rows(matches: DataFrame, standings: DataFrame) -> DataFrame:
    known = F.lit(True)
    for c in (*GROUP_KEY, "home_team_id", "away_team_id", "home_score", "away_score"):
        known = known & F.col(c).isNotNull()
    finished = matches.where(known & text.is_finished_status(F.col("status"), stripped=False)
                             & text.meaningful_group(F.col("group_id")))
    sides = finished.select("match_id", *GROUP_KEY,
                            F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    rows = standings.select(*GROUP_KEY, "team_id", F.col("team_id").alias("found_team"))
    joined = sides.join(rows, [*GROUP_KEY, "team_id"], "left")
    return (joined.groupBy("match_id").agg(F.count_distinct("found_team").alias("found"))
            .where(F.col("found") != 2))


def group_not_mixed_across_tournament_years(standings: DataFrame) -> DataFrame:
    return (standings.groupBy("tournament_id", "group_id")
            .agg(F.count_distinct("competition_year").alias("years"))
            .where(F.col("years") > 1))


def api_matches_have_source_name(matches: DataFrame) -> DataFrame:
    return _provider_rows(matches).where(F.col("source_name").isNull()).select("match_id")


def api_matches_have_source_entity_id(matches: DataFrame) -> DataFrame:
    missing = F.col("source_entity_id").isNull() | (text.strip(F.col("source_entity_id")) == "")
    return _provider_rows(matches).where(missing).select("match_id", "source_name")


def api_matches_have_canonical_status(matches: DataFrame) -> DataFrame:
    bad = ~F.coalesce(F.col("status").isin(*settings.CANONICAL_STATUSES), F.lit(False))
    return _provider_rows(matches).where(bad).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def api_finished_matches_have_non_negative_scores(matches: DataFrame) -> DataFrame:
    both = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    neg = (F.col("home_score") < 0) | (F.col("away_score") < 0)
    return (_provider_rows(matches).where((F.col("status") == "FINISHED") & both & neg)
            .select("match_id", "home_score", "away_score"))


def _prefix_of(mapping: dict[str, str]):
    expr = None
    for source, prefix in mapping.items():
        cond = F.col("source_name") == source
        expr = F.when(cond, F.lit(prefix)) if expr is None else expr.when(cond, F.lit(prefix))
    return expr


def api_team_ids_are_source_prefixed(dim_team: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("team_id").startswith(_prefix_of(settings.SOURCE_TEAM_PREFIX)), F.lit(False))
    return _provider_rows(dim_team).where(~ok).select("team_id", "source_name")


def api_match_ids_are_source_prefixed(matches: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("match_id").startswith(_prefix_of(settings.SOURCE_MATCH_PREFIX)), F.lit(False))
    return _provider_rows(matches).where(~ok).select("match_id", "source_name")


NORMALIZATION_STAGES = ("api_football_normalization", "football_data_normalization")


def api_normalization_did_not_fail_run(ledger: DataFrame) -> DataFrame:
    spark = ledger.sparkSession
    required = spark.createDataFrame([(s,) for s in NORMALIZATION_STAGES], "source_name string")
    seen = ledger.groupBy("source_name").agg(F.count_if(F.col("status") == "failed").alias("_failed"))
    joined = required.join(seen, "source_name", "left")
    problem = F.when(F.col("_failed").isNull(), F.lit("missing")).when(F.col("_failed") > 0, F.lit("failed"))
    return joined.select("source_name", problem.alias("problem")).where(F.col("problem").isNotNull())


def check_queries(layers, ledger: DataFrame | Callable[[], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Every check by report name, as a thunk returning its violations.
    ``ledger`` may be a thunk, so that only the rule that reads it builds it."""
    spark = layers.spark

    def tables() -> dict[str, DataFrame]:
        return {
            "event_log": layers.event_log,
            "dim_team": layers.dim_team,
            "fact_match": layers.fact_match,
            "fact_match_event": layers.fact_match_event,
            "source_contribution_report": layers.source_contribution,
            "state_group_standings": layers.group_standings,
        }

    checks: dict[str, Callable[[], DataFrame]] = {}
    for name in REQUIRED_COLUMNS:
        checks[f"required_columns_{name}"] = (
            lambda n=name: required_columns(spark, tables()).where(F.col("table_name") == n))
    rules = layers.run.points
    checks.update({
        "event_id_unique": lambda: event_id_unique(layers.event_log),
        "event_type_valid": lambda: event_type_valid(layers.event_log),
        "match_id_present_for_match_events": lambda: match_id_present_for_match_events(layers.fact_match_event),
        "team_id_exists_when_needed": lambda: team_id_exists_when_needed(layers.fact_match_event, layers.dim_team),
        "match_has_two_different_teams": lambda: match_has_two_different_teams(layers.fact_match),
        "scores_non_negative": lambda: scores_non_negative(layers.fact_match),
        "points_formula_correct": lambda: points_formula_correct(layers.group_standings, rules),
        "goal_difference_correct": lambda: goal_difference_correct(layers.group_standings),
        "finished_group_match_contributes_two_team_rows":
            lambda: finished_group_match_contributes_two_team_rows(layers.fact_match, layers.group_standings),
        "group_not_mixed_across_tournament_years":
            lambda: group_not_mixed_across_tournament_years(layers.group_standings),
        "api_matches_have_source_name": lambda: api_matches_have_source_name(layers.fact_match),
        "api_matches_have_source_entity_id": lambda: api_matches_have_source_entity_id(layers.fact_match),
        "api_matches_have_canonical_status": lambda: api_matches_have_canonical_status(layers.fact_match),
        "api_finished_matches_have_non_negative_scores":
            lambda: api_finished_matches_have_non_negative_scores(layers.fact_match),
        "api_team_ids_are_source_prefixed": lambda: api_team_ids_are_source_prefixed(layers.dim_team),
        "api_match_ids_are_source_prefixed": lambda: api_match_ids_are_source_prefixed(layers.fact_match),
        "api_normalization_did_not_fail_run":
            lambda: api_normalization_did_not_fail_run(ledger() if callable(ledger) else ledger),
    })
    return checks


def violation_counts(checks: dict[str, Callable[[], DataFrame]]) -> list[tuple[str, int]]:
    """Count every check's violations in a single job and return the summary."""
    parts = [thunk().agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check_name"), "n")
             for name, thunk in checks.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    got = {r["check_name"]: int(r["n"]) for r in union.collect()}
    return [(name, got[name]) for name in checks]


# Rules whose report detail names their first offenders (sorted), and the
# column that names them. A bounded top-k: at most DETAIL_LIMIT values.
DETAIL_COLUMNS = {
    "team_id_exists_when_needed": "team_id",
    "event_type_valid": "event_type",
    "api_matches_have_canonical_status": "status",
}
# How many values a rule names; the others name every one.
DETAIL_LIMITS = {"team_id_exists_when_needed": 10}


def violation_details(checks: dict[str, Callable[[], DataFrame]],
                      counts: list[tuple[str, int]]) -> dict[str, str]:
    """The offending values of the failed rules listed in DETAIL_COLUMNS."""
    details = {}
    for name, n in counts:
        if n > 0 and name in DETAIL_COLUMNS:
            col = DETAIL_COLUMNS[name]
            values = (checks[name]().select(F.col(col).cast("string").alias("v")).distinct()
                      .orderBy(F.col("v").asc_nulls_first()))
            limit = DETAIL_LIMITS.get(name)
            rows = (values.limit(limit) if limit else values).collect()
            shown = ", ".join("null" if r["v"] is None else r["v"] for r in rows)
            details[name] = f"{n} violating row(s); {'first' if limit else 'values'}: {shown}"
    return details


def report_rows(counts: list[tuple[str, int]], details: dict[str, str] | None = None) -> list[tuple]:
    details = details or {}
    total = len(counts)
    failed = sum(1 for _, n in counts if n > 0)
    status = "passed" if failed == 0 else "failed"
    return [(name, n == 0, n, "ok" if n == 0 else details.get(name, f"{n} violating row(s)"), status, total,
             total - failed, failed) for name, n in counts]


def quality_report(spark: SparkSession, counts: list[tuple[str, int]],
                   details: dict[str, str] | None = None) -> DataFrame:
    return spark.createDataFrame(report_rows(counts, details), REPORT_SCHEMA)


def quality_gate(report: DataFrame) -> DataFrame:
    return report.where(~F.col("passed")).select("check_name", "violation_count", "detail")


def enforce_gate(counts: list[tuple[str, int]]) -> None:
    failed = [f"{name} ({n})" for name, n in counts if n > 0]
    if failed:
        raise QualityGateError("quality checks failed: " + ", ".join(failed))
