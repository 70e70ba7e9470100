"""CSV results with a header in every file, unquoted ``NA`` for nulls and optional row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.errors import InputError
from cohortcast.functions.values import quoted
from cohortcast.operators.columns import non_finite_to_null
from cohortcast.operators.numbering import ROW_NUMBER, with_row_numbers
from cohortcast.session import new_scratch_path
from cohortcast.sources import storage

NULL_MARKER = "NA"
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(frame: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a directory of CSV files, written in parallel.

    Doubles keep enough precision to round-trip. With ``single_file``, one task writes ``path``
    as a single file instead, so use it only for small results.
    """
    output_df = frame.repartition(1) if single_file else frame
    _write(non_finite_to_null(output_df), path, single_file, escape='"')


def write_numbered_csv(
    frame: DataFrame, path: str, order_by: str = "id", single_file: bool = False
) -> None:
    """Write CSV like :func:`write_csv`, with a leading row number ordered by ``order_by``.

    The row number column has an empty header. Headers, row numbers and strings are quoted.
    Existing numbers from :func:`~cohortcast.operators.numbering.with_row_numbers` are preserved.
    """
    numbered = (
        frame if ROW_NUMBER in frame.columns else with_row_numbers(frame, order_by)
    )
    dtypes = [(name, dtype) for name, dtype in numbered.dtypes if name != ROW_NUMBER]
    if single_file:
        numbered = numbered.repartition(1).sortWithinPartitions(ROW_NUMBER)
    cells = [
        _format_cell_sql(quoted(name), dtype)
        for name, dtype in [(ROW_NUMBER, "string"), *dtypes]
    ]
    header = ",".join(
        ['""', *('"' + name.replace('"', '""') + '"' for name, _ in dtypes)]
    )
    # Spark has no per-column quoting, so write preformatted lines as one column with quoting off.
    lines = (
        non_finite_to_null(numbered)
        .selectExpr(f"concat_ws(',', {', '.join(cells)})")
        .toDF(header)
    )
    _write(lines, path, single_file, sep="\x1f", quote="", escapeQuotes=False)


def read_csv(
    spark: SparkSession, path: str, schema: str, numbered: bool = False
) -> DataFrame:
    """Read CSV results with ``schema``, expecting a leading ``row_no`` column if ``numbered``."""
    return spark.read.csv(
        path,
        schema=f"{ROW_NUMBER} bigint, {schema}" if numbered else schema,
        header=True,
        nullValue=NULL_MARKER,
        escape='"',
        mode="FAILFAST",
    )


def _format_cell_sql(name: str, dtype: str) -> str:
    """Build the SQL expression that formats a column's values for a numbered CSV file."""
    expr = f"string({name})"
    if dtype == "string":
        quoted_expr = f"""'"' || replace({expr}, '"', '""') || '"'"""
        error_expr = (
            "raise_error('text with a line break cannot go in a numbered file')"
        )
        expr = f"if({expr} RLIKE '[\\n\\r]', {error_expr}, {quoted_expr})"
    return f"coalesce({expr}, '{NULL_MARKER}')"


def _write(frame: DataFrame, path: str, single_file: bool, **options) -> None:
    spark = frame.sparkSession
    options = {
        "header": True,
        "nullValue": NULL_MARKER,
        **_PRESERVE_WHITESPACE_OPTIONS,
        **options,
    }
    if not single_file:
        storage.check_safe_to_overwrite(spark, path)
        frame.write.csv(path, mode="overwrite", **options)
        return
    if storage.glob_paths(spark, f"{path}/*"):
        raise InputError(f"{path} is a folder, so it cannot become a single file")
    staging_dir = new_scratch_path(spark, "csv")
    frame.write.csv(staging_dir, **options)
    (part_file,) = storage.glob_paths(spark, f"{staging_dir}/part-*")
    storage.copy_file(spark, part_file, path)
