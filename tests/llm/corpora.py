"""Small test corpora. All texts here are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortcast.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi tu pe na ri".split(),
    "bb": "sch ung keit ber ge lich zä".split(),
    "cc": "eau oi que é ment ç eux".split(),
}
# Column names that the operators also use.
CONFLICTING_COLUMNS = (
    "found size draw rank leaf line text_key shard group copies fingerprint _fields _mix _copy"
    " _surplus _recurring _packed document score rejected n_lines_dropped"
).split()


def generate_text(seed, n_words, language="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return [
        " ".join(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    ]


def create_texts_df(spark, texts):
    return create_small_df(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (id, text, language, source) tuples."""
    rows = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, and duplicates."""
    regular_rows = [
        (i, generate_text(i, 30 + i, "aa" if i % 2 else "bb"), None, f"s{i % 3}")
        for i in range(40)
    ]
    return [
        *(
            (i, text, "aa" if i % 2 else "bb", source)
            for i, text, _, source in regular_rows
        ),
        (40, None, "aa", "s0"),
        (41, "", "aa", "s1"),
        (42, " \t\n ", None, None),
        (43, generate_text(43, 60_000), None, "s2"),
        (None, generate_text(44, 50), "aa", None),
        (None, generate_text(45, 50), "aa", None),
        (46, generate_text(1, 31), "aa", "s0"),
        *[(47, generate_text(47, 25), "aa", "s1")] * 3,
        (None, None, None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def collect_column(df, name):
    """Collect one column's values, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()


def read_sample_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_duckdb(sql, data_dir, table):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(connection.sql(sql))
