"""Mix sources to target weights with hash thresholds, using only DataFrame operations.

Every document gets a sampling hash. A source's target is met by some number of full passes over
it, plus the documents whose hash is below a threshold. The threshold comes from a histogram of
word counts by source and hash prefix, refining only the bucket that contains the target. Documents
are therefore never sorted or grouped, and the mix for a budget contains that of any smaller budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.llm.frames import same_name_join_keys, lookup_join, unique_column_name
from cohortcast.llm.text import word_count
from cohortcast.operators.numbering import ROW_NUMBER, with_row_numbers
from cohortcast.sources.scratch import Scratch, StoredTable, store

HASH_BITS = 60
BUCKET_BITS = 10

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with the number of full passes and hash threshold per source and budget."""

    sizes: StoredTable
    thresholds: StoredTable
    draw: Column
    source: Column

    def decisions(self) -> DataFrame:
        """Return each input row's size, source size, target, copy count and sampled word count.

        Values are for the last budget; ``copies_by_budget`` has the copy count for every budget.
        """
        joined = lookup_join(
            self.sizes.frame, self.thresholds, same_name_join_keys("source")
        )
        cutoffs = F.col("found.cuts")
        copies = _copy_count(F.element_at(cutoffs, -1), F.col("draw"))
        return joined.select(
            "doc_id",
            "size",
            "found.source_size",
            F.element_at(cutoffs, -1)["target"].alias("target"),
            (copies * F.col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
            F.transform(
                cutoffs, lambda cutoff: _copy_count(cutoff, F.col("draw"))
            ).alias("copies_by_budget"),
        )

    def apply(self, docs: DataFrame, budget_index: int = -1) -> DataFrame:
        """Return the mixed corpus: each row of ``docs``, unchanged, once per sampled copy."""
        mix_col = unique_column_name(docs, "_mix")
        copy_col = unique_column_name(docs, "_copy")
        joined = lookup_join(
            docs, self.thresholds, {"source": self.source}, mix_col, "inner"
        )
        cutoff = F.element_at(
            F.col(mix_col)["cuts"], budget_index + (budget_index >= 0)
        )
        repeats = F.array_repeat(F.lit(0), _copy_count(cutoff, self.draw))
        return joined.withColumn(copy_col, F.explode(repeats)).drop(mix_col, copy_col)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 2.0,
    seed: int = 0,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Allocate each budget, a multiple of the corpus word count, across sources by weight.

    ``weights`` either maps sources to weights (unlisted sources get 0), or is a list assigned
    round-robin to the sources in code point order, nulls last. No source is repeated more than
    ``max_passes`` times; any shortfall is redistributed to the others. The word count sampled from
    a source is within half a document of its target.

    A null source is treated as a separate source. Null and empty texts have size 0, and a source
    with no words is not sampled. The sampling hash covers both key and text, so null keys are safe,
    and rows with the same key and text are sampled together as one document. Other columns are
    ignored. Empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_passes) < 0
    ):
        raise InputError(
            "a mix needs weights and budgets, and none of them may be negative"
        )
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), key, text), 64 - HASH_BITS
    )
    source_name = F.col(source).cast("string")
    sizes = store(
        docs.select(
            F.col(key).alias("doc_id"),
            source_name.alias("source"),
            word_count(text).alias("size"),
            sample_hash.alias("draw"),
        )
    )
    with Scratch(docs.sparkSession) as scratch:
        totals = sizes.frame.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = scratch.store(_assign_weights(totals, weights)).frame
        cutoffs = _find_thresholds(
            sizes.frame, _allocate_budgets(sources, budgets, max_passes), scratch
        )
        cutoff = F.struct("budget", "target", "passes", "threshold")
        by_source = cutoffs.groupBy("source", "source_size")
        thresholds = store(
            by_source.agg(F.array_sort(F.collect_list(cutoff)).alias("cuts"))
        )
    return MixPlan(sizes, thresholds, sample_hash, source_name)


def _copy_count(cutoff: Column, sample_hash: Column) -> Column:
    return (cutoff["passes"] + (sample_hash < cutoff["threshold"]).cast("int")).cast(
        "int"
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        by_name = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        names = F.lit(list(by_name)).cast("array<string>")
        mapped_weight = F.map_from_arrays(names, F.lit(list(by_name.values())))[
            F.col("source")
        ]
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = with_row_numbers(sources, F.asc_nulls_last("source"))
    index = ((F.col(ROW_NUMBER) - 1) % len(weights)).cast("int")
    return ranked.withColumn("weight", F.lit(list(map(float, weights)))[index]).drop(
        ROW_NUMBER
    )


def _allocate_budgets(
    sources: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Compute the target, number of full passes and remaining words per source and budget.

    Uses water-filling: the words per unit of weight increase until no more sources hit their cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_passes)
    rates, prev_capped_counts = [0.0] * len(budgets), None
    while True:
        agg_exprs = []
        for budget, rate in zip(budgets, rates):
            is_capped = cap <= weight * rate
            capped_size = F.sum(F.when(is_capped, size).otherwise(0))
            remaining_words = F.sum(size) * float(budget) - capped_size * float(
                max_passes
            )
            next_rate = F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
            agg_exprs.append(
                F.struct(F.greatest(next_rate, F.lit(rate)), F.count_if(is_capped))
            )
        rates, capped_counts = zip(*sources.agg(*agg_exprs).first())
        if capped_counts == prev_capped_counts:
            break
        prev_capped_counts = capped_counts
    targets = F.array(*(F.least(cap, weight * rate) for rate in rates))
    allocations = sources.select(
        "source", size, F.posexplode(targets).alias("budget", "target")
    )
    passes = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
    return allocations.withColumns(
        {"passes": passes, "wanted": F.col("target") - passes * size}
    )


def _find_thresholds(
    sizes: DataFrame, targets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find the hash ``threshold`` that samples each target's ``wanted`` word count.

    A search is pending while its threshold is null; ``prefix`` is its current hash bucket.
    """
    initial_threshold = F.when(F.col("wanted") <= 0, F.lit(0).cast("long"))
    searches = targets.withColumns(
        {"prefix": F.lit(0).cast("long"), "threshold": initial_threshold}
    )
    is_pending = F.isnull("threshold")
    finished = searches.where(~is_pending)
    candidates = sizes.where("size > 0").drop("doc_id")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        searches = scratch.store(
            _refine_searches(searches.where(is_pending), candidates, shift)
        ).frame
        finished = finished.unionByName(searches.where(~is_pending))
        if searches.where(is_pending).isEmpty():
            break
        boundaries = scratch.store(
            searches.where(is_pending).select("source", "prefix").distinct()
        )
        join_keys = {"source": F.col("source"), "prefix": F.shiftright("draw", shift)}
        candidates = scratch.store(
            lookup_join(candidates, boundaries, join_keys, how="semi")
        ).frame
    return finished


def _refine_searches(
    searches: DataFrame, candidates: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search to the bucket where the cumulative word count reaches its target.

    A search finishes when that bucket contains a single distinct hash.
    """
    histogram = candidates.groupBy(
        F.col("source").alias("of"), F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    histogram = histogram.withColumn("parent", F.shiftright("bucket", BUCKET_BITS))
    remaining = F.col("wanted")
    words = F.col("words")
    words_before = F.col("before")
    running_total = F.sum(words).over(
        Window.partitionBy("of", "parent").orderBy("bucket")
    )
    join_condition = [
        F.col("source").eqNullSafe(F.col("of")),
        F.col("prefix") == F.col("parent"),
        (words_before < remaining) & (remaining <= words_before + words),
    ]
    round_up = (2 * (remaining - words_before) >= words).cast("long")
    refined = searches.join(
        histogram.withColumn("before", running_total - words), join_condition
    ).withColumns(
        {
            "wanted": remaining - words_before,
            "prefix": F.col("bucket"),
            "threshold": F.when(F.col("low") == F.col("high"), F.col("low") + round_up),
        }
    )
    return refined.select(searches.columns)
