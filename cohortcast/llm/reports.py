"""Reports that each run one corpus operator over a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import bpe, maxscore, pii, settings, sketches
from cohortcast.llm.frames import read_table, repartition_small_input
from cohortcast.llm.language_id import fit_language_model, identify_languages
from cohortcast.llm.line_templates import find_recurring_lines
from cohortcast.llm.mixing import plan_mix
from cohortcast.llm.pii_spans import BASE_KINDS
from cohortcast.llm.sharding import plan_shards
from cohortcast.llm.simhash import near_duplicate_groups
from cohortcast.llm.url_filter import classify_urls


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and sampled word counts for a budget of 150% of the corpus.

    Weights 5, 2 and 1 are assigned to sources round-robin, with at most two passes per source. The
    50% and 100% mixes are subsets of this one; ``copies_by_budget`` has copy counts for all three.
    """
    docs = read_table(spark, data_dir, "documents")
    mix = plan_mix(
        docs, settings.SOURCE_WEIGHTS, settings.MIX_BUDGETS, settings.MAX_PASSES
    )
    return mix.decisions()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a recurring template from each document and count the dropped lines."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = find_recurring_lines(docs).remove_from(docs)
    return cleaned.select("doc_id", "text", "n_lines_dropped")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", (checksum % 3).eqNullSafe(1))
    model = fit_language_model(docs.where(~F.col("held_out")))
    predictions = identify_languages(repartition_small_input(docs), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight size-balanced shards, co-locating duplicates.

    ``grown_shard`` is null, because a packing for one more shard is not derived from this one.
    """
    plan = plan_shards(
        read_table(spark, data_dir, "documents"), n_shards=settings.N_SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assigned = plan.assignments()
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_shingle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's merged document sketch and estimated distinct shingle count."""
    merged = sketches.merge_sketches(
        sketches.add_sketches(_read_documents(spark, data_dir)), "source"
    )
    return merged.select(
        "source",
        sketches.sketch_to_hex("sketch").alias("fingerprint"),
        sketches.estimate_distinct_shingles("sketch").alias("n_shingles"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""
    docs = _read_documents(spark, data_dir)
    annotated = pii.detect_pii(docs, pii.fit_span_classifier(docs))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return F.array_size(
            F.filter(base_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return annotated.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantised inner product."""
    vector = maxscore.quantize("embedding", settings.VECTOR_SCALE)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    queries = vectors.where(F.col("vec_id") % settings.QUERY_INTERVAL == 0)
    return maxscore.top_k(vectors, queries, settings.N_NEIGHBOURS)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(settings.tokenizer_path(tokenizer_dir))
    return bpe.round_trip(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and longest matching site rule, or else its ``fallback_rule``."""
    rules = [*settings.SITE_RULES, *settings.FALLBACK_RULES]
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    is_site_rule = F.col("rule").isin([rule.name for rule in settings.SITE_RULES])
    return classified.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("fallback_rule"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))
