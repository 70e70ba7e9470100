"""Test that both line parsers match each other and a pure Python reference parser."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortcast.functions import fields
from cohortcast.functions.wide_fields import array_digest, parse_dense, parse_sparse
from cohortcast.session import create_small_df
from cohortcast.sources.blocks import PredictorBlock
from tests.support.brute_force import parse_field

# Synthetic field values, most of them deliberately malformed.
EDGE_CASE_FIELDS = st.one_of(
    st.text("0123456789+-.eE \t\rxd\n", max_size=6),
    st.floats().map(repr),
    st.decimals(allow_nan=False).map(str),
    st.sampled_from(
        [
            "0",
            "0",
            "NA",
            "NaN",
            "Inf",
            "-Inf",
            "+Inf",
            "nan",
            "1e309",
            "2e-324",
            "x",
            "٣",
        ]
    ),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_FIELDS, min_size=60, max_size=60))
def test_field_validation_and_parsing_match_python_reference(spark, samples):
    lines = [["0", "1.5", "0"] for _ in samples]
    for line_no, (line, sample) in enumerate(zip(lines, samples)):
        line[line_no % 3] = sample
    rows = [(line_no, 1, ",".join(line)) for line_no, line in enumerate(lines)]
    block = PredictorBlock(
        create_small_df(spark, rows, "line_no long, id long, cells string"),
        ("a", "b", "c"),
    )
    cells = F.col("cells")
    accepted_df = block.accepted().select(
        "line_no", fields.parse_numbers(cells), parse_dense(cells, 3)
    )
    parsed = {line_no: arrays for line_no, *arrays in accepted_df.collect()}
    rejected = {row.line_no: row.bad_position for row in block.rejected().collect()}
    for line_no, line in enumerate(lines):
        values = [parse_field(field) for field in line]
        if None in values:
            assert rejected[line_no] == values.index(None) + 1 and line_no not in parsed
        else:
            expected = [None if np.isnan(value) else value for value in values]
            assert parsed[line_no] == [expected, expected] and line_no not in rejected


def test_parse_sparse_keeps_nulls_and_omits_zeros(spark):
    lines_df = create_small_df(
        spark, [("0,NA,0.0,-2,0",), ("0,0,0,0,0",)], "cells string"
    )
    parsed = [
        tuple(row[0]) for row in lines_df.select(parse_sparse(F.col("cells"))).collect()
    ]
    assert parsed == [([1, 3], [None, -2.0]), ([], [])]


def test_digest_weights_values_by_position(spark):
    df = create_small_df(spark, [([None, 0.0, -2.0, 0.5],)], "features array<double>")
    assert tuple(df.select(array_digest(F.col("features"))).first()[0]) == (
        4,
        1,
        2,
        None,
        0.5,
        8.0,
    )


def test_long_lines_are_validated_through_the_last_field(spark):
    width = 200_000
    lines = [
        ",".join([field] * (width - 1) + [last])
        for field in ("0", " -1.5e3")
        for last in "7?"
    ]
    df = create_small_df(spark, [(line,) for line in lines], "cells string")
    results = df.select(fields.is_well_formed(F.col("cells"), width)).collect()
    assert [is_valid for (is_valid,) in results] == [True, False, True, False]
