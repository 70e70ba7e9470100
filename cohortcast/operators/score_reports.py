"""Validate, deduplicate and upsert score reports, including late arrivals and corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.values import array_literal, is_finite, unpack_array_sql
from cohortcast.sources.versioned import VersionedTable

# Field order sets precedence in struct comparisons: latest test time, then highest report ID.
_REPORT_TYPE = "struct<tested_at: timestamp, report_id: bigint, score: double>"


def _classify_reports(reports_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    target = F.lower(F.trim("outcome_name"))
    reason = (
        F.when(F.col("id").isNull(), "no_id")
        .when(F.col("tested_at").isNull(), "no_test_time")
        .when(~is_finite(F.col("score")), "no_score")
        .when(target.isNull() | ~target.isin(*targets), "unknown_outcome")
    )
    return reports_df.withColumns({"target": target, "reason": reason})


def get_valid_reports(reports_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return reports with an ID, a test time, a finite score and a known ``target``."""
    return (
        _classify_reports(reports_df, targets)
        .where(F.col("reason").isNull())
        .drop("reason")
    )


def get_invalid_reports(reports_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return invalid reports with their original values and a rejection ``reason``."""
    return (
        _classify_reports(reports_df, targets)
        .where(F.col("reason").isNotNull())
        .drop("target")
    )


def _get_latest_reports(reports_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return an array per ID with each target's latest valid report, or null if it has none.

    The first aggregation is partially applied before the shuffle, which limits skew: a subject
    with many reports is reduced to one row per target and task.
    """
    report = F.struct("tested_at", "report_id", "score")
    latest_df = (
        get_valid_reports(reports_df, targets)
        .groupBy("id", "target")
        .agg(F.max(report).alias("best"))
    )
    by_target = F.map_from_entries(F.collect_list(F.struct("target", "best")))
    ordered_reports = F.transform(
        array_literal(targets, "string"), lambda name: F.col("by_target")[name]
    )
    per_id_df = latest_df.groupBy("id").agg(by_target.alias("by_target"))
    return per_id_df.select("id", ordered_reports.alias("winners"))


def get_latest_scores(reports_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return the latest valid scores for each reported ID, with one column per target."""
    scores_df = _get_latest_reports(reports_df, targets).select(
        "id", F.col("winners.score").alias("scores")
    )
    return scores_df.selectExpr("id", *unpack_array_sql("scores", targets))


class ScoreStore:
    """A versioned table of measured scores, updated by merging reports.

    The latest report is stored with each score, so merges are idempotent and order-independent:
    an older report never overwrites a newer one. Each merge commits one complete version.
    """

    def __init__(self, spark: SparkSession, path: str, targets: Sequence[str]) -> None:
        self.targets = tuple(targets)
        score_fields = ", ".join(f"{name} double" for name in targets)
        schema = f"id bigint, {score_fields}, is_original boolean, reports array<{_REPORT_TYPE}>"
        self.table = VersionedTable(spark, path, schema, ["id"])

    def start_from(self, outcomes_df: DataFrame) -> None:
        """Write ``outcomes_df`` as a new version, reapplying previously merged reports."""
        reported_df = (
            self.table.read().where("reports IS NOT NULL").select("id", "reports")
        )
        original_df = outcomes_df.select(
            "id", *self.targets, F.lit(True).alias("is_original")
        )
        merged_df = self._with_reported_scores(
            original_df.join(reported_df, "id", "full")
        )
        self.table.replace(merged_df, self._next_version())

    def merge(self, reports_df: DataFrame) -> None:
        """Upsert scores from the latest reports. Only reported subjects are rewritten."""
        latest_reports = F.zip_with(
            "reports", "winners", lambda old, new: F.greatest(old, new)
        )
        joined_df = _get_latest_reports(reports_df, self.targets).join(
            self.table.read(), "id", "left"
        )
        updates_df = joined_df.withColumn(
            "reports", F.coalesce(latest_reports, "winners")
        )
        self.table.upsert(self._with_reported_scores(updates_df), self._next_version())

    def scores(self) -> DataFrame:
        """Return the current scores with each row's count of reported scores and merge action."""
        n_reported = F.coalesce(F.array_size(F.array_compact("reports")), F.lit(0))
        action = (
            F.when(~F.col("is_original"), "inserted")
            .when(n_reported > 0, "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            "id", *self.targets, n_reported.alias("n_reported"), action.alias("action")
        )

    def _with_reported_scores(self, df: DataFrame) -> DataFrame:
        score_exprs = [
            f"coalesce(reports[{i}].score, {t}) AS {t}"
            for i, t in enumerate(self.targets)
        ]
        is_original = "coalesce(is_original, false) AS is_original"
        return df.selectExpr("id", *score_exprs, is_original, "reports")

    def _next_version(self) -> int:
        latest = self.table.latest_version()
        return 0 if latest is None else latest + 1
