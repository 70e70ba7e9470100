"""Tests for source mixing against a reference that sorts each source's documents by random draw."""

from collections import Counter

import pytest

from cohortcast.errors import InputError
from cohortcast.llm import reports
from cohortcast.llm.mixing import plan_mix
from tests.llm import corpora
from tests.support.comparing import get_physical_plan


def expected_targets(sizes, budget, max_passes=2):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining = {}, budget * sum(sizes.values())
    while weights:
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > max_passes * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_passes * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


def assert_meets_targets(decisions, texts_and_sources):
    sizes = Counter()
    for text, source in texts_and_sources:
        sizes[source] += len(corpora.split_words(text))
    for source, target in expected_targets(sizes, 1.5).items():
        rows = [row for row in decisions if row.source == source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        group_counts = Counter((row.doc_id, row["size"]) for row in rows)
        max_group_size = max(size * count for (_, size), count in group_counts.items())
        assert abs(sum(row.taken for row in rows) - target) <= max_group_size / 2 + 1e-6
    assert all(row.taken in (0, row["size"], 2 * row["size"]) for row in decisions)


def test_report_meets_every_target_with_nested_mixes(spark, sample_dir):
    result = reports.source_mix(spark, sample_dir)
    decisions = result.collect()
    table = corpora.read_sample_table(sample_dir, "documents").to_pydict()
    assert sorted(row.doc_id for row in decisions) == sorted(table["doc_id"])
    assert_meets_targets(decisions, zip(table["text"], table["source"]))
    assert all(
        row.copies_by_budget == sorted(row.copies_by_budget) for row in decisions
    )
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Sort ")
    )


def test_refined_threshold_matches_sort_based_reference(spark, without_broadcasts):
    rows = [(i, "w " * (1 + i % 7), None, "hot") for i in range(20_000)]
    mix = plan_mix(corpora.create_documents_df(spark, rows), {"hot": 1}, [0.37])
    remaining = 0.37 * sum(1 + i % 7 for i in range(20_000))
    expected = set()
    for row in sorted(mix.sizes.frame.collect(), key=lambda row: row.draw):
        if 2 * remaining < row["size"]:
            break
        expected.add(row.doc_id)
        remaining -= row["size"]
    assert {
        row.doc_id for row in mix.decisions().where("copies = 1").collect()
    } == expected


def test_mix_of_edge_case_rows_is_independent_of_partitioning(odd_docs):
    mix = plan_mix(odd_docs, (5, 2, 1), [1.5])
    decisions = mix.decisions().collect()
    assert_meets_targets(
        decisions, [(row[1], row[3]) for row in corpora.make_edge_case_rows()]
    )

    mixed_df = plan_mix(odd_docs.repartition(5), (5, 2, 1), [1.5]).apply(odd_docs)
    assert mixed_df.columns == odd_docs.columns
    expected = Counter()
    for row in decisions:
        expected[row.doc_id, "mine"] += row.copies
    assert Counter((row.doc_id, row.copies) for row in mixed_df.collect()) == +expected


def test_unlisted_sources_have_zero_weight_and_max_passes_is_enforced(spark):
    rows = [(i, "a b", None, source) for i, source in enumerate(["x", "y", None] * 4)]
    mix = plan_mix(
        corpora.create_documents_df(spark, rows), {"x": 1, None: 9}, [10], max_passes=3
    )
    copies = {(row.source, row.copies) for row in mix.decisions().collect()}
    assert copies == {("x", 3), ("y", 0), (None, 3)}


def test_empty_table_and_invalid_weights(no_docs):
    assert plan_mix(no_docs, (1,)).decisions().isEmpty()
    with pytest.raises(InputError):
        plan_mix(no_docs, (1, -1))
