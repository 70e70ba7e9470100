"""Jobs that ingest, stage and export data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.values import pack, quoted
from cohortcast.functions.wide_fields import array_digest
from cohortcast.operators.design import DesignMatrix
from cohortcast.plans.outputs import OutputStore
from cohortcast.plans.study import Study
from cohortcast.session import run_concurrently
from cohortcast.sources.blocks import PredictorBlock
from cohortcast.sources.catalog import run_sql
from cohortcast.sources.csv_results import read_csv, write_csv, write_numbered_csv
from cohortcast.sources.schemas import BLOCK_PREDICTORS, KEY, SCHEMAS
from cohortcast.sources.sqlite import read_database

TRAINING_TABLE = "train_y"
SCORING_TABLE = "test_mtx"
WIDE_TABLE = "pred3"


def load_database(spark: SparkSession, path: str) -> DataFrame:
    """Register each SQLite user table as a temp view and union their rows in a common schema.

    Each row contains its ``table_name``, id, string ``texts`` and floating-point ``numbers``.
    """

    def register_and_normalise(name: str, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(quoted(name))
        string_cols = [
            quoted(column) for column, dtype in df.dtypes if dtype == "string"
        ]
        double_cols = [column for column, dtype in df.dtypes if dtype == "double"]
        return df.select(
            F.lit(name).alias("table_name"),
            KEY,
            F.array(*string_cols).cast("array<string>").alias("texts"),
            pack(double_cols).alias("numbers"),
        )

    tables = read_database(spark, path)
    return reduce(
        DataFrame.unionByName, map(register_and_normalise, tables, tables.values())
    )


def scan_predictor_file(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    table: str = "pred2_lines",
) -> DataFrame:
    """Read the id and typed ``features`` of every well-formed line of a headerless predictor file.

    Malformed lines do not fail the job. They are quarantined and their count is reported.
    """
    block = PredictorBlock.from_csv(
        spark, path, BLOCK_PREDICTORS[table], numbered=False
    )
    return _scan(block, OutputStore(spark, output_dir), table)


def scan_unknown_file(
    spark: SparkSession,
    path: str,
    first: int,
    output_dir: str | None = None,
    name: str = "lines",
) -> DesignMatrix:
    """Read a file of any width like :func:`scan_predictor_file`, numbering terms from ``v<first>``.

    The width is inferred from the lines and reported under ``name`` along with the rejected lines.
    """
    block = PredictorBlock.of_unknown_width(spark, path, "v", first)
    return DesignMatrix(_scan(block, OutputStore(spark, output_dir), name), block.terms)


def audit_unknown_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    first: int = 106,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the files in order, number their predictors consecutively, and return per-line digests."""
    audits = []
    for name, path in paths.items():
        design = scan_unknown_file(spark, path, first, output_dir, name)
        first = first + len(design.terms)
        terms = design.terms or ("",)
        audits.append(
            design.rows.select(
                KEY, array_digest(F.col("features")).alias("digest")
            ).select(
                F.lit(name).alias("table_name"),
                KEY,
                "digest.n_values",
                F.lit(terms[0]).alias("first_term"),
                F.lit(terms[-1]).alias("last_term"),
                "digest.n_missing",
                "digest.checksum",
            )
        )
    return reduce(DataFrame.unionByName, audits)


def _scan(block: PredictorBlock, outputs: OutputStore, name: str) -> DataFrame:
    outputs.set_aside(name, block.rejected(), len(block.terms))
    outputs.report(
        f"{name}_scan", width=len(block.terms), n_rejected=block.n_rejected()
    )
    return block.accepted().select(KEY, block.readings().alias("features"))


def audit_wide_file(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-line digests of the wide file, to verify that no value was lost or shifted."""
    lines = scan_predictor_file(spark, path, output_dir, "pred3_lines")
    digest_df = lines.select(KEY, array_digest(F.col("features")).alias("digest"))
    return digest_df.select(KEY, "digest.*").drop("n_values")


def sql_scan(
    spark: SparkSession, data_dir: str, statement: str = "SELECT * FROM outcome"
) -> DataFrame:
    """Run a SQL statement against ``demo``, ``pred`` and ``outcome``."""
    return run_sql(spark, statement, Study(spark, data_dir).subject_tables)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each extra predictor's type from all lines, showing where bad values force a string."""
    return Study(spark, data_dir).block("pred2_lines").inferred_types()


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the malformed lines of both predictor files and return their rejection reasons."""
    with Study(spark, data_dir) as study:
        quarantined = OutputStore(spark, output_dir).set_aside_lines(
            study, BLOCK_PREDICTORS
        )
    rejections = [
        lines.select(F.lit(name).alias("table_name"), "*").drop("cells")
        for name, lines in zip(BLOCK_PREDICTORS, quarantined)
    ]
    return reduce(DataFrame.unionByName, rejections)


def publish_frames(
    outputs: OutputStore, subjects: DesignMatrix, suffix: str = ""
) -> list[DesignMatrix]:
    """Publish the training and scoring tables to staging and return the stored copies."""
    tables = {TRAINING_TABLE: subjects.labelled(), SCORING_TABLE: subjects.unlabelled()}
    tasks = [
        partial(outputs.staging.publish, name + suffix, design)
        for name, design in tables.items()
    ]
    return run_concurrently(outputs.spark, *tasks)


def stage_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the base tables, overwrite them with the medium ones, and describe the final contents."""
    outputs = OutputStore(spark, output_dir)
    with Study(spark, data_dir) as study:
        for feature_set in ("base", "medium"):
            publish_frames(outputs, study.staged_subjects(feature_set))

    def describe_table(name: str) -> DataFrame:
        df = outputs.staging.lookup(name).rows
        n_labels = (
            F.size(F.array_compact("labels")) if "labels" in df.columns else F.lit(0)
        )
        return df.select(
            F.lit(name).alias("table_name"),
            KEY,
            F.size("features").alias("n_features"),
            n_labels.alias("n_labels"),
        )

    table_names = [
        name
        for name in outputs.staging.names()
        if name in (TRAINING_TABLE, SCORING_TABLE)
    ]
    return reduce(DataFrame.unionByName, map(describe_table, table_names))


def parquet_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each subject's latest wide line as typed Parquet and return a digest per stored row.

    The wide jobs accept this copy (``staged/pred3`` in the output directory) as ``staged_block``.
    """
    with Study(spark, data_dir) as study:
        design = DesignMatrix.of_block(study.block("pred3_lines"), dense=True)
        staged_df = (
            OutputStore(spark, output_dir).staging.publish(WIDE_TABLE, design).rows
        )
    return staged_df.select(
        KEY, "line_no", array_digest(F.col("features")).alias("digest")
    ).select(KEY, "line_no", "digest.n_values", "digest.n_missing", "digest.checksum")


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the measured scores as CSV and read them back."""
    path = OutputStore(spark, output_dir).path(
        "outcome.csv" if single_file else "outcome"
    )
    write_csv(Study(spark, data_dir).outcome, path, single_file)
    return read_csv(spark, path, SCHEMAS["outcome"])


def csv_sink_numbered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "o1",
) -> DataFrame:
    """Export one score as CSV with row numbers ordered by id, and read it back."""
    path = OutputStore(spark, output_dir).path("outcome_numbered")
    scores = Study(spark, data_dir).outcome.select(KEY, target)
    write_numbered_csv(scores, path, KEY)
    return read_csv(spark, path, scores.schema.toDDL(), numbered=True)
