"""Headerless CSV files of extra predictors: each line has an id, then any number of values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.functions import fields
from cohortcast.functions.values import array_literal, numbered_names
from cohortcast.functions.wide_fields import parse_dense, parse_sparse
from cohortcast.operators.numbering import get_partition_offsets
from cohortcast.session import create_small_df
from cohortcast.sources.scratch import Scratch

# Lines with more values than this are parsed in Arrow batches and modelled in sparse form.
WIDE_BLOCK_THRESHOLD = 2_000
MAX_BROADCAST_SPLITS = 200_000
MAX_BROADCAST_LINES = 1_000_000


@dataclass
class PredictorBlock:
    """Raw ``lines`` (``line_no``, ``id``, unparsed ``cells``) and their predictor ``terms``.

    A line is well-formed if it has an id and exactly one number or null marker per term. An id
    may have many lines; its current one is the well-formed line with the highest ``line_no``.

    Lines are validated once, on first use, and the results are stored in ``scratch`` without the
    raw text. When ``numbered`` is false there is no current line, so only malformed lines are
    stored, including their text, which lets ``rejected`` avoid rescanning the file.

    Streams are validated inline, as are files with too many malformed lines to broadcast their
    keys, so filtering for accepted or rejected lines never shuffles the raw text.
    """

    lines: DataFrame
    terms: tuple[str, ...]
    scratch: Scratch | None = None
    numbered: bool = True
    _checked: tuple[DataFrame, int] | None = field(default=None, init=False, repr=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False)

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        path: str,
        terms: Sequence[str],
        numbered: bool = True,
        scratch: Scratch | None = None,
    ) -> PredictorBlock:
        """Read the file or directory at ``path``.

        Lines are numbered from 1, ordered by file name and then position. This requires a copy
        in scratch storage; pass ``numbered=False`` when the order does not matter.
        """
        text = spark.read.text(path, lineSep="\n")
        if numbered:
            text = _add_line_numbers(text, len(terms), scratch or Scratch(spark))
        else:
            text = text.withColumn("line_no", F.lit(None).cast("bigint"))
        id_and_cells = F.split("value", ",", 2)
        lines = text.select(
            "line_no",
            fields.parse_integer(F.substring_index("value", ",", 1)).alias("id"),
            F.get(id_and_cells, 1).alias("cells"),
        )
        return cls(lines, tuple(terms), scratch, numbered)

    @classmethod
    def of_unknown_width(
        cls, spark: SparkSession, path: str, prefix: str, first: int
    ) -> PredictorBlock:
        """Read a file, inferring its width and numbering its predictors from ``first``.

        The width is the most common value count among lines with an id and a comma. Ties resolve
        to the largest count, and the width is 0 if there are no such lines.
        """
        lines = cls.from_csv(spark, path, (), numbered=False).lines
        widths = lines.dropna(subset=["id", "cells"]).select(
            fields.field_count(F.col("cells"))
        )
        counts = widths.toDF("width").groupBy("width").count()
        width = counts.agg(F.max(F.struct("count", "width"))["width"]).first()[0] or 0
        return cls(
            lines, numbered_names(prefix, first, first + width - 1), numbered=False
        )

    @property
    def is_wide(self) -> bool:
        """Whether the block has too many predictors for a dense array."""
        return len(self.terms) > WIDE_BLOCK_THRESHOLD

    def accepted(self) -> DataFrame:
        """Return all well-formed lines, including duplicates."""
        return self._lines_with(verdict=True)

    def current(self) -> DataFrame:
        """Return each id's latest well-formed line, with its well-formed count as ``n_lines``.

        Deduplication runs on the validation results and needs only two numbers per id, partially
        aggregated before the shuffle. The raw text is then joined by line number, never sorted.
        """
        if not self.numbered:
            raise InputError("lines that were read without numbers have no order")
        max_line = F.max("line_no").alias("line_no")
        n_lines = F.count("*").alias("n_lines")
        if self.lines.isStreaming:
            cells = F.max_by("cells", "line_no").alias("cells")
            return self.accepted().groupBy("id").agg(max_line, cells, n_lines)
        validation_df, join_hint = self._verdicts()
        latest = (
            validation_df.where("is_well_formed")
            .groupBy("id")
            .agg(max_line, n_lines)
            .drop("id")
        )
        current = self.lines.join(latest.hint(join_hint), "line_no")
        return current.select("id", "line_no", "cells", "n_lines")

    def ids(self) -> DataFrame:
        """Return the ids of well-formed lines, with duplicates. Numbered lines are not reread."""
        if not self.numbered:
            return self.accepted().select("id")
        return self._verdicts()[0].where("is_well_formed").select("id")

    def rejected(self) -> DataFrame:
        """Return the raw malformed lines with ``n_fields``, ``reason`` and ``bad_position``."""
        cells = F.col("cells")
        reason = (
            F.when(F.col("id").isNull(), "no_id")
            .when(F.col("n_fields") != len(self.terms), "field_count")
            .otherwise("bad_number")
        )
        bad_position = F.when(
            F.col("reason") == "bad_number", fields.first_invalid_field(cells)
        )
        return (
            self._lines_with(verdict=False)
            .withColumn("n_fields", fields.field_count(cells))
            .withColumn("reason", reason)
            .withColumn("bad_position", bad_position)
        )

    def n_rejected(self) -> int:
        """Count the malformed lines."""
        validation_df, _ = self._verdicts()
        _, n_stored = self._checked
        return (
            validation_df.where("NOT is_well_formed").count()
            if self.numbered
            else n_stored
        )

    def readings(self) -> Column:
        """Parse an accepted line's ``cells`` into an array, with null for missing values."""
        if self.is_wide:
            return parse_dense(F.col("cells"), len(self.terms))
        return fields.parse_numbers(F.col("cells"))

    def sparse_readings(self) -> Column:
        """Parse an accepted line's ``cells`` into positions and values, omitting zeros."""
        return parse_sparse(F.col("cells"))

    def inferred_types(self) -> DataFrame:
        """Count each column's fields by kind and infer the narrowest type that fits them all.

        Includes every line with an id and the expected field count, even with invalid values.
        """
        is_eligible = F.col("id").isNotNull() & (
            fields.field_count(F.col("cells")) == len(self.terms)
        )
        field_kinds = (
            self.lines.where(is_eligible)
            .select(F.posexplode(F.split("cells", ",")).alias("position", "field"))
            .select("position", fields.classify_field(F.col("field")).alias("kind"))
        )
        counts = field_kinds.groupBy("position", "kind").count()
        all_positions = self.lines.sparkSession.range(len(self.terms)).toDF("position")
        kinds = ("missing", "whole", "decimal", "other")
        totals = [
            F.sum(F.when(F.col("kind") == kind, F.col("count")).otherwise(0)).alias(
                f"n_{kind}"
            )
            for kind in kinds
        ]
        column_name = array_literal(self.terms, "string")[F.col("position")].alias(
            "column_name"
        )
        inferred_type = (
            F.when(F.col("n_other") > 0, "string")
            .when(F.col("n_decimal") > 0, "double")
            .when(F.col("n_whole") > 0, "integer")
            .otherwise("unknown")
        )
        return (
            counts.unionByName(all_positions, allowMissingColumns=True)
            .groupBy(column_name)
            .agg(*totals)
            .withColumn("inferred_type", inferred_type)
        )

    def _is_well_formed(self) -> Column:
        return F.col("id").isNotNull() & fields.is_well_formed(
            F.col("cells"), len(self.terms)
        )

    def _line_key(self) -> Column:
        """Return the key that distinguishes lines with the same id.

        For unnumbered lines a hash of the text is enough, since the text determines validity.
        """
        return F.col("line_no") if self.numbered else F.xxhash64("cells")

    def _verdicts(self) -> tuple[DataFrame, str]:
        """Return each stored line's key, id and validity, and a join hint based on row count."""
        with self._lock:
            if self._checked is None:
                flagged = self.lines.select(
                    self._line_key(), "id", "cells", self._is_well_formed()
                )
                validation_df = flagged.toDF("line_no", "id", "cells", "is_well_formed")
                scratch = self.scratch or Scratch(self.lines.sparkSession)
                if self.numbered:
                    stored = scratch.store(validation_df.drop("cells"))
                    self._checked = stored.frame, stored.n_rows
                else:
                    self._checked = _store_malformed(
                        validation_df, len(self.terms), scratch
                    )
        validation_df, n_lines = self._checked
        return validation_df, (
            "broadcast" if n_lines <= MAX_BROADCAST_LINES else "shuffle_hash"
        )

    def _has_few_bad_lines(self) -> bool:
        """Check whether the malformed lines' keys can be broadcast, regardless of file size."""
        _, join_hint = self._verdicts()
        return join_hint == "broadcast" or self.n_rejected() <= MAX_BROADCAST_LINES

    def _lines_with(self, verdict: bool) -> DataFrame:
        if not (verdict or self.numbered or self.lines.isStreaming):
            malformed, _ = self._verdicts()
            return malformed.selectExpr("bigint(NULL) AS line_no", "id", "cells")
        if self.lines.isStreaming or not self._has_few_bad_lines():
            return self.lines.where(self._is_well_formed() == verdict)
        validation_df, _ = self._verdicts()
        bad_keys = validation_df.where("NOT is_well_formed").selectExpr(
            "line_no AS bad_key", "id AS bad_id"
        )
        join_cond = [
            self._line_key() == F.col("bad_key"),
            F.col("id").eqNullSafe(F.col("bad_id")),
        ]
        bad_keys = bad_keys if self.numbered else bad_keys.distinct()
        return self.lines.join(
            F.broadcast(bad_keys), join_cond, "anti" if verdict else "semi"
        )


def _store_malformed(
    validation_df: DataFrame, width: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Store the malformed lines in ``validation_df`` and count them in the same pass."""
    observation = Observation()
    observed = validation_df.observe(
        observation, F.expr("count_if(NOT is_well_formed) AS n_lines")
    )
    # A malformed line can far exceed the expected width, so keep row groups small.
    stored = scratch.store(
        observed.where("NOT is_well_formed"), max(width, WIDE_BLOCK_THRESHOLD)
    )
    return stored.frame, observation.get["n_lines"]


def _add_line_numbers(text: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Add ``line_no`` to a text scan using each line's position in its split and the split sizes.

    The lines are materialized first because a second scan might split the files differently.
    One row per split is collected to the driver.
    """
    spark = text.sparkSession
    split_keys = ["file_path", "file_block_start"]
    split_cols = [F.col("_metadata")[name].alias(name) for name in split_keys]
    indexed = text.select(
        "value", *split_cols, F.monotonically_increasing_id().alias("serial")
    )
    indexed = scratch.store(indexed, width).frame
    rows = get_partition_offsets(indexed, split_keys, "serial")
    offsets = create_small_df(
        spark, rows, "file_path string, file_block_start bigint, shift bigint"
    )
    offsets = offsets.hint(
        "broadcast" if len(rows) <= MAX_BROADCAST_SPLITS else "shuffle_hash"
    )
    return indexed.join(offsets, split_keys).selectExpr(
        "serial + shift AS line_no", "value"
    )
