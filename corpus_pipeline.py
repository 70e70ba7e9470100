"""Turn a raw corpus into a tokenized training mix, in five stages.

Every stage takes a session, the previous stage's output and the corpus folder. All but the last
preserve their input columns, including extra ones. Empty input produces empty output.
Stages can run standalone, so each one that runs Python sets the Arrow batch size limit itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import bpe, settings
from cohortcast.llm.frames import (
    read_table,
    repartition_small_input,
    limit_arrow_batch_size,
)
from cohortcast.llm.language_id import fit_language_model, identify_languages
from cohortcast.llm.line_templates import find_recurring_lines
from cohortcast.llm.mixing import plan_mix
from cohortcast.llm.simhash import drop_near_duplicates
from cohortcast.llm.text import WORD
from cohortcast.sources.scratch import Scratch


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels, and drop the documents it cannot identify.

    Null texts and texts without letters are always dropped. A null label only excludes a row from
    training.
    """
    limit_arrow_batch_size(spark)
    model = fit_language_model(docs)
    classified_df = identify_languages(
        _wrap_rows_with_text(repartition_small_input(docs)), model
    )
    return classified_df.where(~F.col("rejected")).select("document.*")


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, update ``n_chars`` and drop boilerplate-only documents.

    Documents without boilerplate, including null and empty ones, pass unchanged. Near-duplicates
    count as one document, so their shared content is preserved for the next stage to deduplicate.
    """
    limit_arrow_batch_size(spark)
    recurring_lines = find_recurring_lines(docs, group_near_copies=True)
    cleaned_df = recurring_lines.remove_from(_wrap_rows_with_text(docs))
    is_unchanged = F.col("n_lines_dropped") == 0
    n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
        F.length("text")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    filtered_df = cleaned_df.where(is_unchanged | F.col("text").rlike(WORD))
    return filtered_df.select(document.alias("document")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the smallest id per group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(repartition_small_input(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights; each document appears zero to two times."""
    budgets = settings.MIX_BUDGETS[-1:]
    return plan_mix(docs, settings.SOURCE_WEIGHTS, budgets, settings.MAX_PASSES).apply(
        docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode losslessly. Null text counts as empty."""
    limit_arrow_batch_size(spark)
    vocabulary = bpe.Vocabulary.load(settings.tokenizer_path())
    return bpe.round_trip(repartition_small_input(docs), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_recurring_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage and read by the next stage. It
    is deleted as soon as the next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.store(stage(spark, docs, sf_dir)).frame
        if previous_scratch:
            previous_scratch.release()
        previous_scratch = scratch
    return docs


def _wrap_rows_with_text(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside its text, so operators cannot overwrite its columns."""
    return docs.select(F.struct("*").alias("document"), "text")
