"""Load the study's input tables from a directory and build design matrices from them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.operators import joins
from cohortcast.operators.categories import Levels, learn_levels
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.recipes import DerivedGrid, FixedGrid, Recipe
from cohortcast.operators.scoring import LinearModel
from cohortcast.session import run_concurrently
from cohortcast.sources import storage
from cohortcast.sources.blocks import (
    MAX_BROADCAST_LINES,
    WIDE_BLOCK_THRESHOLD,
    PredictorBlock,
)
from cohortcast.sources.catalog import load_design, save_design
from cohortcast.sources.schemas import (
    BASE_PREDICTORS,
    BLOCK_PREDICTORS,
    CATEGORIES,
    KEY,
    SCORES,
    conform_to_schema,
    read_table,
    validate_schema,
)
from cohortcast.sources.scratch import Scratch
from cohortcast.sources.sqlite import read_sqlite_table

SUBJECT_TABLES = ("demo", "pred", "outcome")
# The predictor files that each feature set adds to the dummy variables and base predictors.
FEATURE_SETS = {
    "base": (),
    "medium": ("pred2_lines",),
    "wide": ("pred3_lines",),
    "cumulative": ("pred2_lines", "pred3_lines"),
}
# The study's fixed grid of 100 penalties and its two lasso tuning recipes.
STUDY_GRID = FixedGrid.between(1e3, 1e-3)
FIXED_GRID_LASSO = Recipe("lasso", STUDY_GRID)
DERIVED_GRID_LASSO = Recipe("lasso", DerivedGrid())


class Study:
    """Lazily loaded input tables under ``data_dir``.

    Each table is read from ``<name>.parquet``, falling back to ``pred2.csv`` and ``pred3.csv`` for
    the predictor files and to the directory's SQLite file for other tables. ``paths`` overrides
    individual table locations. ``staged`` points to typed copies of predictor files written by
    :func:`~cohortcast.plans.ingest.parquet_staging`, which models use instead of the raw files.

    As a context manager, the study releases its scratch data on exit, so materialize any results
    needed afterwards. Without a ``with`` block, scratch data remains until the application ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str = "",
        paths: Mapping[str, str] | None = None,
        staged: Mapping[str, str | None] | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.paths = dict(paths or {})
        self.staged = dict(staged or {})
        self._built: dict[str, Any] = {}
        self._locks: dict[str, Lock] = {}

    def __enter__(self) -> Study:
        return self

    def __exit__(self, *exc_info) -> None:
        if "scratch" in self._built:
            self.scratch.release()

    @property
    def scratch(self) -> Scratch:
        """Temporary storage for line validation results and parsed lines."""
        return self._once("scratch", lambda: Scratch(self.spark))

    def locate(self, name: str) -> str:
        """Resolve the path of the table ``name``."""
        if name in self.paths:
            return str(self.paths[name])
        raw_pattern = (
            f"{name.removesuffix('_lines')}.csv"
            if name in BLOCK_PREDICTORS
            else "*.sqlite"
        )
        if storage.exists(self.spark, f"{self.data_dir}/{name}.parquet"):
            return f"{self.data_dir}/{name}.parquet"
        matches = storage.glob_paths(self.spark, f"{self.data_dir}/{raw_pattern}")
        if len(matches) != 1:
            raise InputError(
                f"{self.data_dir} needs {name}.parquet or exactly one {raw_pattern}"
            )
        return matches[0]

    def table(self, name: str) -> DataFrame:
        """Return the table ``name``, conformed to its declared schema."""
        return self._once(name, lambda: self._read(name))

    @property
    def demo(self) -> DataFrame:
        """Each subject's gender and age band."""
        return self.table("demo")

    @property
    def pred(self) -> DataFrame:
        """Each subject's base predictors."""
        return self.table("pred")

    @property
    def outcome(self) -> DataFrame:
        """The measured scores of the subjects that were tested."""
        return self.table("outcome")

    @property
    def subject_tables(self) -> dict[str, DataFrame]:
        """The three tables with one row per subject, keyed by name."""
        return {name: getattr(self, name) for name in SUBJECT_TABLES}

    def block(self, name: str) -> PredictorBlock:
        """Return the raw lines of one predictor file as a ``PredictorBlock``."""
        terms = BLOCK_PREDICTORS[name]
        return self._once(
            f"{name} block",
            lambda: PredictorBlock(self.table(name), terms, self.scratch),
        )

    def stored_model(self, name: str) -> LinearModel:
        """Load the set of linear models saved as ``name``."""
        coefficients_df = self.table("stored_models").where(F.col("model_name") == name)
        return LinearModel.from_table(
            coefficients_df.withColumnRenamed("outcome_name", "target"), SCORES
        )

    def checked(self) -> Study:
        """Validate the subject tables' schemas and key uniqueness, and return this study."""

        def validate_schemas() -> None:
            for name in SUBJECT_TABLES:
                if (path := self.locate(name)).endswith(".parquet"):
                    validate_schema(name, self.spark.read.parquet(path).schema)

        tables = self.subject_tables
        run_concurrently(
            self.spark, validate_schemas, lambda: joins.require_unique_keys(tables, KEY)
        )
        return self

    @property
    def levels(self) -> Levels:
        """Category levels from all of ``demo``, so every cohort has the same dummy encoding."""
        return self._once("levels", lambda: learn_levels(self.demo, CATEGORIES))

    def cohorts(self, outcome: DataFrame | None = None) -> DataFrame:
        """Assign each eligible subject to ``idall`` if it has scores, otherwise ``idmissing``."""
        return joins.cohorts([self.demo, self.pred], outcome or self.outcome, KEY)

    def design(self, feature_set: str = "base") -> DesignMatrix:
        """Build the design matrix for subjects present in every source of ``feature_set``."""
        return self.widen(self._base_design(), feature_set)

    def subjects(
        self,
        feature_set: str = "base",
        targets: Sequence[str] = SCORES,
        outcome: DataFrame | None = None,
    ) -> DesignMatrix:
        """Return :meth:`design` with ``targets`` as labels, null for untested subjects."""
        labelled = self._base_design().with_labels(
            outcome or self.outcome, targets, "left"
        )
        return self.widen(labelled, feature_set)

    def staged_subjects(
        self, feature_set: str = "base", targets: Sequence[str] = SCORES
    ) -> DesignMatrix:
        """Materialize :meth:`subjects` so repeated scans do not redo the parsing and joins."""

        def build() -> DesignMatrix:
            tables = self.subject_tables.values()
            demo, pred, outcome = (self.narrow(df, feature_set) for df in tables)
            labelled = self._design_of(demo, pred).with_labels(outcome, targets, "left")
            return self.stage(self.widen(labelled, feature_set, narrowed=True))

        return self._once(f"{feature_set} subjects with {tuple(targets)}", build)

    def stage(self, design: DesignMatrix) -> DesignMatrix:
        """Materialize ``design`` in the study's scratch space and return the stored copy."""
        path = self.scratch.path()
        save_design(design, path)
        return load_design(self.spark, path)

    def widen(
        self, design: DesignMatrix, feature_set: str, narrowed: bool = False
    ) -> DesignMatrix:
        """Append the predictor blocks of ``feature_set`` to ``design``.

        If ``narrowed``, unstaged blocks that are not wide are pre-filtered with :meth:`narrow`.
        """
        if feature_set not in FEATURE_SETS:
            raise InputError(
                f"unknown feature set {feature_set}; use {', '.join(FEATURE_SETS)}"
            )
        for name in FEATURE_SETS[feature_set]:
            if staged_path := self.staged.get(name):
                design = design.append(
                    load_design(self.spark, str(staged_path)).as_sparse()
                )
            elif narrowed and not self.block(name).is_wide:
                block_design = DesignMatrix.of_block(self.block(name), dense=True)
                design = design.append(
                    replace(
                        block_design, rows=self.narrow(block_design.rows, feature_set)
                    )
                )
            else:
                design = design.append_block(self.block(name))
        return design

    def narrow(self, df: DataFrame, feature_set: str) -> DataFrame:
        """Pre-filter ``df`` to ids in the wide file of ``feature_set`` with a broadcast semi join.

        A wide file has few lines relative to its size. If there are still too many ids to
        broadcast, the filter is skipped and the downstream join drops the unmatched rows.
        """
        for name in FEATURE_SETS.get(feature_set, ()):
            if len(BLOCK_PREDICTORS[name]) > WIDE_BLOCK_THRESHOLD:
                ids_df, n_lines = self._line_ids(name)
                if n_lines <= MAX_BROADCAST_LINES:
                    df = df.join(F.broadcast(ids_df), KEY, "semi")
        return df

    def _line_ids(self, name: str) -> tuple[DataFrame, int]:
        def build() -> tuple[DataFrame, int]:
            if staged_path := self.staged.get(name):
                ids_df = load_design(self.spark, str(staged_path)).rows.select(KEY)
            else:
                ids_df = self.block(name).ids()
            return ids_df, ids_df.count()

        return self._once(f"{name} ids", build)

    def _once(self, cache_key: str, build: Callable[[], Any]) -> Any:
        """Return the cached value for ``cache_key``, building it on first use. Thread-safe."""
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._built:
                self._built[cache_key] = build()
            return self._built[cache_key]

    def _read(self, name: str) -> DataFrame:
        path = self.locate(name)
        if path.endswith(".parquet"):
            return read_table(self.spark, name, path)
        if terms := BLOCK_PREDICTORS.get(name):
            return PredictorBlock.from_csv(
                self.spark, path, terms, scratch=self.scratch
            ).lines
        return conform_to_schema(name, read_sqlite_table(self.spark, path, name))

    def _base_design(self) -> DesignMatrix:
        return self._once("base_design", lambda: self._design_of(self.demo, self.pred))

    def _design_of(self, demo: DataFrame, pred: DataFrame) -> DesignMatrix:
        return DesignMatrix.of_categories(demo, self.levels, KEY).append_numbers(
            pred, BASE_PREDICTORS
        )
