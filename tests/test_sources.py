"""Tests that file readers and writers do not drop, misalign or duplicate data."""

import math
import sqlite3
from contextlib import closing
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.score_reports import ScoreStore
from cohortcast.plans import features, ingest, late_scores
from cohortcast.plans.study import SUBJECT_TABLES
from cohortcast.session import create_small_df
from cohortcast.sources import blocks, sqlite
from cohortcast.sources.blocks import PredictorBlock
from cohortcast.sources.catalog import StagingArea
from cohortcast.sources.csv_results import read_csv, write_csv, write_numbered_csv
from cohortcast.sources.schemas import BLOCK_PREDICTORS, SCHEMAS
from cohortcast.sources.sqlite import read_database, read_sqlite_table
from cohortcast.sources.storage import read_json
from cohortcast.sources.versioned import VersionedTable
from tests.support import made_up_study
from tests.support.comparing import (
    assert_same_rows,
    read_csv_files,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.support.movement import count_rows_read, measure_shuffle


@pytest.fixture
def database(tmp_path):
    path = tmp_path / "odd name?.sqlite"
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.executescript("""
            CREATE TABLE "a ""full"" list" (id INTEGER PRIMARY KEY AUTOINCREMENT, t TEXT, x REAL);
            INSERT INTO "a ""full"" list" VALUES
                (-9223372036854775808, '', 9e999), (2, ' Ü ', NULL),
                (9223372036854775807, NULL, 0.1);
            CREATE TABLE pairs (a TEXT, b INT, n NUMERIC, PRIMARY KEY (a, b)) WITHOUT ROWID;
            INSERT INTO pairs VALUES ('x', 2, 1), ('x', 1, 2.5), ('a', 3, NULL);
            CREATE TABLE "empty" (id INT, data BLOB);
            CREATE TABLE mixed (n INTEGER);
            INSERT INTO mixed VALUES (1), (2.5);
            """)
    return path


def test_sqlite_tables_load_unchanged(spark, database):
    original_bytes = database.read_bytes()
    tables = read_database(spark, str(database))
    assert list(tables) == ['a "full" list', "empty", "mixed", "pairs"]
    expected_rows = [(-(2**63), "", math.inf), (2, " Ü ", None), (2**63 - 1, None, 0.1)]
    assert collect_sorted_rows(tables['a "full" list']) == expected_rows
    assert tables["empty"].dtypes == [("id", "bigint"), ("data", "binary")]
    assert tables["empty"].isEmpty()
    with pytest.raises(Exception, match="column n holds a value that is no int64"):
        tables["mixed"].collect()
    assert database.read_bytes() == original_bytes


@pytest.mark.parametrize("rows_per_task", [1, 2, 3])
def test_sqlite_partitions_cover_each_row_once(spark, database, rows_per_task):
    pairs_df = read_sqlite_table(
        spark, str(database), "pairs", ["b", "n"], rows_per_task
    )
    assert pairs_df.rdd.getNumPartitions() == math.ceil(3 / rows_per_task)
    assert collect_sorted_rows(pairs_df) == [(1, 2.5), (2, 1.0), (3, None)]


def test_missing_database_is_not_created(spark, tmp_path):
    with pytest.raises(InputError, match="is not a file"):
        read_database(spark, f"{tmp_path}/absent.sqlite")
    assert not list(tmp_path.iterdir())


def test_sqlite_probing_is_distributed_across_tasks(spark, tmp_path, monkeypatch):
    ids = [-(2**63), *range(5_000), 2**40, 2**63 - 1]
    with closing(sqlite3.connect(tmp_path / "a.sqlite")) as connection, connection:
        connection.execute("CREATE TABLE t (id INTEGER PRIMARY KEY, untyped)")
        connection.executemany(
            "INSERT INTO t VALUES (?, ?)", [(n, n % 5 or 0.5) for n in ids]
        )
    monkeypatch.setattr(sqlite, "PROBED_BYTES_PER_TASK", 20_000)
    driver_steps = []
    original_connect = sqlite3.connect

    def connect_with_step_counter(*args, **kwargs):
        connection = original_connect(*args, **kwargs)
        connection.set_progress_handler(lambda: driver_steps.append(1), 1)
        return connection

    monkeypatch.setattr(sqlite3, "connect", connect_with_step_counter)
    df = read_sqlite_table(spark, f"{tmp_path}/a.sqlite", "t", rows_per_task=2_000)
    assert (
        collect_sorted_rows(df) == [(n, n % 5 or 0.5) for n in ids]
        and 0 < len(driver_steps) < 500
    )


def test_database_in_object_store_is_rejected(spark):
    with pytest.raises(InputError, match="has mounted"):
        read_database(spark, "s3a://made-up/study.sqlite")


@pytest.mark.parametrize(
    ("text", "terms", "rows"),
    [
        (
            "1,2\n2,3,NA\n2,3,NA\n3,x\nid,a,b,c\n4\n",
            ("v7", "v8"),
            [(2, [3.0, None])] * 2,
        ),
        ("1,\n", ("v7",), [(1, [None])]),
        ("1\n,2\n", (), []),
    ],
)
def test_width_is_inferred_from_most_common_field_count(
    spark, tmp_path, text, terms, rows
):
    (tmp_path / "a.csv").write_text(text)
    scanned = ingest.scan_unknown_file(spark, f"{tmp_path}/a.csv", 7, tmp_path)
    assert (scanned.terms, collect_sorted_rows(scanned.rows)) == (terms, rows)
    scan_report = read_json(spark, f"{tmp_path}/reports/lines_scan.json")
    assert scan_report == {
        "width": len(terms),
        "n_rejected": text.count("\n") - len(rows),
    }


@pytest.mark.parametrize("most_broadcast", [100, 0])
def test_large_file_is_scanned_without_full_shuffle(
    spark, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(blocks, "MAX_BROADCAST_LINES", most_broadcast)
    # The malformed lines are synthetic test data.
    malformed_lines = ["1,x,2", "1,x,2", "2,3", "3,4,5,6", ",7,8", "4", ""]
    lines = [f"{n % 900},{n % 900},NA" for n in range(1_000)] + malformed_lines
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    rows = []

    def scan():
        rows.extend(
            collect_sorted_rows(
                ingest.scan_unknown_file(spark, f"{tmp_path}/a.csv", 7, tmp_path).rows
            )
        )

    assert measure_shuffle(spark, scan).n_rows < 50
    assert sorted(rows) == sorted((n % 900, [n % 900, None]) for n in range(1_000))
    scan_report = read_json(spark, f"{tmp_path}/reports/lines_scan.json")
    assert scan_report == {"width": 2, "n_rejected": len(malformed_lines)}


@pytest.mark.parametrize(("most_broadcast", "checks_again"), [(10, False), (9, True)])
def test_lines_are_revalidated_only_if_rejects_exceed_broadcast_limit(
    spark, monkeypatch, most_broadcast, checks_again
):
    monkeypatch.setattr(blocks, "MAX_BROADCAST_LINES", most_broadcast)
    # Every tenth line contains a synthetic non-numeric value.
    columns = [
        "id AS line_no",
        "id % 7 AS id",
        "if(id % 10 = 0, 'x', string(id)) AS cells",
    ]
    block = PredictorBlock(spark.range(100).selectExpr(*columns), ("a",))
    for lines_df, is_malformed in [(block.accepted(), False), (block.rejected(), True)]:
        plan = get_physical_plan(lines_df)
        assert (
            "hashpartitioning" not in plan and ("find_in_set" in plan) == checks_again
        )
        expected = [n for n in range(100) if (n % 10 == 0) == is_malformed]
        assert sorted(row.line_no for row in lines_df.collect()) == expected


def test_unknown_width_file_is_read_at_most_three_times(spark, tmp_path):
    # Every hundredth line contains a synthetic non-numeric value.
    lines = [f"{n},{n if n % 100 else 'x'},NA" for n in range(1_000)]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    rows = []

    def audit():
        rows.extend(
            collect_sorted_rows(
                ingest.audit_unknown_files(spark, {"a": f"{tmp_path}/a.csv"})
            )
        )

    assert len(lines) <= count_rows_read(spark, audit) < 3.1 * len(lines)
    assert rows == [("a", n, 2, "v106", "v107", 1, n) for n in range(1_000) if n % 100]


@pytest.mark.parametrize("most_broadcast", [100, 0])
def test_scan_quarantines_malformed_lines_unchanged(
    spark, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(blocks, "MAX_BROADCAST_LINES", most_broadcast)
    # The malformed lines are synthetic. Some share an id or field values with a valid line.
    valid_lines = ["1,2,3", "1,2,3", "2,,NA", "3,4,5"]
    malformed_lines = ["", ",2,3", "1,2,x", "1,2,x", "2", "2,", "3,4,5,6"]
    (tmp_path / "a.csv").write_text("\n".join(valid_lines + malformed_lines))
    scanned = ingest.scan_unknown_file(spark, f"{tmp_path}/a.csv", 7, tmp_path)
    assert collect_sorted_rows(scanned.rows) == [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [None, None]),
        (3, [4, 5]),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/lines")
    assert quarantine_df.schema.simpleString() == (
        "struct<line_no:bigint,id:bigint,cells:string,n_fields:int,reason:string,bad_position:int>"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (None, None, None, 0, "no_id", None),
        (None, None, "2,3", 2, "no_id", None),
        (None, 1, "2,x", 2, "bad_number", 2),
        (None, 1, "2,x", 2, "bad_number", 2),
        (None, 2, None, 0, "field_count", None),
        (None, 2, "", 1, "field_count", None),
        (None, 3, "4,5,6", 3, "field_count", None),
    ]
    assert read_json(spark, f"{tmp_path}/reports/lines_scan.json")["n_rejected"] == len(
        malformed_lines
    )
    for numbered in (False, True):
        block = PredictorBlock.from_csv(
            spark, f"{tmp_path}/a.csv", scanned.terms, numbered
        )
        assert collect_sorted_rows(block.ids()) == [(1,), (1,), (2,), (3,)]
        assert block.n_rejected() == len(malformed_lines)


def test_scan_result_is_readable_after_quarantine_overwrite(spark, tmp_path):
    # The malformed line is synthetic test data.
    (tmp_path / "a.csv").write_text("1,2\n1,x\n")
    (tmp_path / "empty.csv").write_text("")
    first_scan = ingest.scan_unknown_file(spark, f"{tmp_path}/a.csv", 7, tmp_path)
    empty_scan = ingest.scan_unknown_file(spark, f"{tmp_path}/empty.csv", 7, tmp_path)
    assert (
        collect_sorted_rows(first_scan.rows),
        collect_sorted_rows(empty_scan.rows),
    ) == ([(1, [2.0])], [])
    assert read_json(spark, f"{tmp_path}/reports/lines_scan.json") == {
        "width": 0,
        "n_rejected": 0,
    }
    assert spark.read.parquet(f"{tmp_path}/quarantine/lines").isEmpty()


def test_features_can_be_appended_after_sparse_block(spark):
    df = spark.range(1).selectExpr(
        "id", "1d a", "0d b", "3d c", "4d d", "0d e", "NULL f"
    )
    first_block, last_block = (
        DesignMatrix.of_numbers(df, list(names)).as_sparse() for names in ("bc", "ef")
    )
    design = (
        DesignMatrix.of_numbers(df, ["a"])
        .append(first_block)
        .append_numbers(df, ["d"])
        .append(last_block)
    )
    assert design.terms == tuple("abcdef")
    assert collect_sorted_rows(design.entries())[1:] == [
        (0, 1.0),
        (2, 3.0),
        (3, 4.0),
        (5, None),
    ]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for file_idx in range(3):
        lines = [
            f"{line_no % 7},{line_no}"
            for line_no in range(file_idx * 50 + 1, file_idx * 50 + 51)
        ]
        (tmp_path / f"{file_idx}.csv").write_text("\r\n".join(lines))
    block = PredictorBlock.from_csv(spark, str(tmp_path), ["value"])
    numbered_df = block.accepted().select("line_no", block.readings())
    assert collect_sorted_rows(numbered_df) == [(n, [n]) for n in range(1, 151)]
    assert sorted(row.line_no for row in block.current().collect()) == list(
        range(144, 151)
    )


def test_wide_file_scan_reads_all_fields_and_counts_rejects(spark, tmp_path):
    values = [n / 8 for n in range(44_850)]
    line = ",".join(map(str, values))
    # All lines but the first are deliberately corrupted.
    (tmp_path / "wide.csv").write_text(f" 7 ,{line}\n8,{line},\n7.5,{line}\n\n9\n")
    scanned_df = ingest.scan_predictor_file(
        spark, f"{tmp_path}/wide.csv", tmp_path, "pred3_lines"
    )
    assert collect_sorted_rows(scanned_df) == [(7, values)]
    scan_report = read_json(spark, f"{tmp_path}/reports/pred3_lines_scan.json")
    assert scan_report == {"width": 44_850, "n_rejected": 4}
    checksum = sum(position * value for position, value in enumerate(values, start=1))
    audit_df = ingest.audit_wide_file(spark, f"{tmp_path}/wide.csv")
    assert collect_sorted_rows(audit_df) == [(7, 0, 44_849, 0.0, values[-1], checksum)]


def test_wide_file_audit_reads_twice_and_uses_single_udf(spark, tmp_path):
    zeros = "0," * 44_848
    # More lines than fit in one parsing batch. The last three are deliberately corrupted.
    lines = [f"{n % 7},{n % 50},{zeros}NA" for n in range(100)] + [
        f"1,{zeros}",
        f",1,{zeros}1",
        "",
    ]
    (tmp_path / "wide.csv").write_text("\n".join(lines) + "\n")
    plans, rows = [], []

    def audit():
        audit_df = ingest.audit_wide_file(spark, f"{tmp_path}/wide.csv")
        plans.append(get_physical_plan(audit_df))
        rows.extend(collect_sorted_rows(audit_df))

    assert len(lines) <= count_rows_read(spark, audit) < 2.1 * len(lines)
    assert plans[0].count("ArrowEvalPython") == 1
    assert rows == sorted(
        (n % 7, 1, int(n % 50 > 0), n % 50, None, n % 50) for n in range(100)
    )


def test_study_from_raw_files_matches_parquet_study(spark, odd_dir, tmp_path):
    tables = made_up_study.tables()
    with closing(sqlite3.connect(tmp_path / "study.sqlite")) as connection:
        for name in SUBJECT_TABLES:
            tables[name].to_pandas().rename(columns=str.upper).to_sql(
                name, connection, index=False
            )
    lines = tables["pred2_lines"].sort_by("line_no").to_pylist()
    csv_lines = [f"{line['id']},{line['cells']}".replace("\n", "?") for line in lines]
    (tmp_path / "pred2.csv").write_text("\n".join(csv_lines))
    assert_same_rows(
        *(features.bind_columns(spark, d).toArrow() for d in (tmp_path, odd_dir))
    )
    records_df = ingest.load_database(spark, f"{tmp_path}/study.sqlite")
    shapes_df = records_df.groupBy(
        "table_name", F.size("texts"), F.size("numbers")
    ).count()
    assert collect_sorted_rows(shapes_df) == [
        ("demo", 2, 0, 219),
        ("outcome", 0, 18, 166),
        ("pred", 0, 105, 220),
    ]


SCHEMA = "id bigint, score double, note string"
RESULT_ROWS = [
    (-(2**63), 5e-324, ' a "b", c'),
    (9, 0.1 + 0.2, "x"),
    (10, math.nan, None),
    (2**62, -1e22, "y"),
]
EXPECTED_ROUND_TRIP_ROWS = [
    (key, None if score != score else score, note) for key, score, note in RESULT_ROWS
]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_is_lossless(spark, tmp_path, single_file):
    df = create_small_df(spark, RESULT_ROWS, SCHEMA)
    csv_path = f"{tmp_path}/a"
    numbered_path = f"{tmp_path}/b"
    for _ in range(2):
        write_csv(df, csv_path, single_file)
        write_numbered_csv(df, numbered_path, "id", single_file)
    assert (tmp_path / "a").is_file() == single_file
    assert (
        collect_sorted_rows(read_csv(spark, csv_path, SCHEMA))
        == EXPECTED_ROUND_TRIP_ROWS
    )
    numbered_rows = [
        (row_number, *row)
        for row_number, row in enumerate(EXPECTED_ROUND_TRIP_ROWS, start=1)
    ]
    assert (
        collect_sorted_rows(read_csv(spark, numbered_path, SCHEMA, numbered=True))
        == numbered_rows
    )


def test_numbered_csv_format(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = (
        spark.range(40)
        .selectExpr("40 - id AS id", "nullif(id, 0) / 2 AS o1")
        .repartition(3)
    )
    write_numbered_csv(df, f"{tmp_path}/many")
    write_numbered_csv(df, f"{tmp_path}/one.csv", single_file=True)
    expected = [f'"{n}",{n},{(40 - n) / 2 or "NA"}' for n in range(1, 41)]
    files = read_csv_files(tmp_path / "many")
    assert len(files) > 1 and {lines[0] for lines in files} == {'"","id","o1"'}
    assert [line for lines in files for line in lines[1:]] == expected
    assert (tmp_path / "one.csv").read_text().splitlines() == [
        '"","id","o1"',
        *expected,
    ]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for single_file in (False, True):
        with pytest.raises(InputError):
            write_csv(spark.range(1), str(tmp_path), single_file)
    assert (tmp_path / "notes.txt").exists()


def test_staged_tables_keep_their_names(spark, odd_dir, tmp_path):
    ingest.parquet_staging(spark, odd_dir, tmp_path)
    staging = StagingArea(spark, f"{tmp_path}/staged")
    assert staging.lookup("pred3").terms == BLOCK_PREDICTORS["pred3_lines"]
    staging.publish(
        "pred3",
        DesignMatrix.of_numbers(spark.range(2).selectExpr("id", "1d AS a"), ["a"]),
    )
    assert staging.names() == ["pred3"] and staging.lookup("pred3").terms == ("a",)
    assert collect_sorted_rows(spark.table("pred3")) == [(0, [1.0]), (1, [1.0])]


def test_versioned_upserts_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], snapshot_every=2
    )
    assert table.latest_version() is None and table.read().isEmpty()
    for version in (0, 1, 2, 2, 3):
        table.upsert(
            spark.range(version, version + 2).withColumn("value", F.lit(version)),
            version,
        )
    table.upsert(spark.range(9).withColumn("value", F.lit(-1)), 3)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(9).selectExpr(
                "id", "if(id < 8, 4, raise_error('stopped')) value"
            ),
            4,
        )
    assert table.latest_version() == 3
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert collect_sorted_rows(table.read(before=2)) == [(0, 0), (1, 1), (2, 1)]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


def test_stale_report_does_not_overwrite_newer_report(spark, tmp_path):
    def make_report_df(report_id, day, score):
        timestamp = datetime(2025, 1, day, tzinfo=UTC)
        return create_small_df(
            spark,
            [(report_id, 1, "o1", score, timestamp, timestamp)],
            SCHEMAS["late_scores"],
        )

    store = ScoreStore(spark, str(tmp_path), ["o1", "o2"])
    store.start_from(
        create_small_df(spark, [(1, 1.0, 2.0)], "id bigint, o1 double, o2 double")
    )
    store.merge(make_report_df(5, day=9, score=50.0))
    store.merge(make_report_df(6, day=8, score=60.0))
    assert collect_sorted_rows(store.scores()) == [(1, 50.0, 2.0, 1, "updated")]


def test_outcome_upsert_is_idempotent(spark, odd_dir, tmp_path):
    assert_same_rows(
        *(late_scores.outcome_upsert(spark, odd_dir, tmp_path).toArrow() for _ in "12")
    )
    reasons_df = (
        spark.read.parquet(f"{tmp_path}/quarantine/late_scores")
        .select("reason")
        .distinct()
    )
    assert collect_sorted_rows(reasons_df) == [
        ("no_id",),
        ("no_score",),
        ("no_test_time",),
        ("unknown_outcome",),
    ]
