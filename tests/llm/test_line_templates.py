"""Tests for removing lines that match recurring templates. Log lines and addresses are synthetic."""

import pytest

import corpus_pipeline
from cohortcast.errors import InputError
from cohortcast.llm import line_templates, reports
from cohortcast.llm.line_templates import find_recurring_lines
from tests.llm import corpora
from tests.llm.corpora import generate_text


def remove_recurring_lines(docs, **options):
    recurring = find_recurring_lines(docs, **options)
    templates = dict(map(tuple, recurring.templates.collect()))
    return corpora.collect_column(recurring.remove_from(docs), "text"), templates


def test_variable_fields_become_wildcards_and_other_lines_are_preserved(
    spark, without_broadcasts
):
    bodies = [
        f"{generate_text(i, 12)}\n\n  {generate_text(100 + i, 9)}\r" for i in range(12)
    ]
    texts = [
        f"Posted by {generate_text(200 + i, 1)} in the general forum today\n{text}\n"
        f"{2000 + i}  Copyright   by Acme, write to user{i}@example.com"
        for i, text in enumerate(bodies)
    ]
    infrequent = [
        f"{generate_text(300 + i, 8)}\nseen in only four texts" for i in range(4)
    ]
    tabular = ["\n".join(f"row {i} of one single table" for i in range(20))]
    numeric = [f"{i} {i + 1} {i + 2} total" for i in range(8)]
    duplicates = [generate_text(400, 20)] * 9
    result, templates = remove_recurring_lines(
        corpora.create_texts_df(
            spark, texts + infrequent + tabular + numeric + duplicates
        )
    )
    assert result == bodies + infrequent + tabular + numeric + duplicates
    assert templates == {
        "Posted by <*> in the general forum today": 12,
        "<*> Copyright by Acme, write to <*>": 12,
    }


def test_leaf_split_preserves_frequent_and_rare_templates(spark):
    frequent = [
        f"In the {generate_text(i, 1)} we saw that nothing had changed at all"
        for i in range(300)
    ]
    rare = [
        f"In the end {generate_text(i, 1)} went home and slept for a week"
        for i in range(5)
    ]
    unique = [f"In the {generate_text(1000 + i, 9)}" for i in range(300)]
    texts = [
        f"{line}\n{generate_text(2000 + i, 5)}"
        for i, line in enumerate(frequent + rare + unique)
    ]
    result, templates = remove_recurring_lines(
        corpora.create_texts_df(spark, texts), leaf_capacity=16
    )
    assert result == [text.split("\n")[1] for text in texts[:305]] + texts[305:]
    assert sorted(templates.values()) == [5, 300]


def test_leaf_split_does_not_replicate_long_lines_per_segment(spark, monkeypatch):
    line_counts = []
    original_match = line_templates._match_in_pieces

    def count_and_match(lines, *options):
        line_counts.append(lines.count())
        return original_match(lines, *options)

    monkeypatch.setattr(line_templates, "_match_in_pieces", count_and_match)
    notices = [
        f"In the {generate_text(0, 997)} {generate_text(1 + i, 1)}" for i in range(20)
    ]
    unique = [f"In the {generate_text(100 + i, 998)}" for i in range(40)]
    result, templates = remove_recurring_lines(
        corpora.create_texts_df(spark, notices + unique), leaf_capacity=16
    )
    assert result == [""] * 20 + unique and templates == {
        f"In the {generate_text(0, 997)} <*>": 20
    }
    assert line_counts[0] == 60 and line_counts[1] <= 20


def test_templates_sharing_one_segment_are_merged(spark, without_broadcasts):
    def make_line(seed):
        first, second, third = generate_text(seed, 3).split()
        return f"In the {first} {second} we {third} nothing at all today"

    unique = [f"In the {generate_text(100 + i, 8)}" for i in range(200)]
    docs = corpora.create_texts_df(spark, [*map(make_line, range(5)), *unique])
    result, templates = remove_recurring_lines(docs, leaf_capacity=8)
    assert result == [""] * 5 + unique
    assert templates == {"In the <*> <*> we <*> nothing at all today": 5}


def test_rare_template_in_skewed_segment_is_found_with_or_without_split(spark):
    rare = [
        f"In the {name} of Acme" for name in ("hall", "yard", "name", "heart", "shade")
    ]
    unique = [f"In the {'x' * i} of {'y' * i}" for i in range(1, 201)]
    docs = corpora.create_texts_df(spark, rare + unique)
    expected = [""] * 5 + unique, {"In the <*> of Acme": 5}
    assert (
        remove_recurring_lines(docs, leaf_capacity=8)
        == remove_recurring_lines(docs)
        == expected
    )


def test_segment_is_split_until_groups_are_small_or_homogeneous(spark):
    similar = [f"In the {'z' * i} of Acme" for i in range(1, 8)]
    unique = [f"In the {'x' * i} of {'y' * i}" for i in range(1, 101)]
    result, templates = remove_recurring_lines(
        corpora.create_texts_df(spark, similar + unique), leaf_capacity=2
    )
    assert result == [""] * 7 + unique and templates == {"In the <*> of Acme": 7}


def test_removes_only_boilerplate_from_near_duplicates(spark):
    body = [generate_text(i, 15) for i in range(10)]
    near_duplicates = ["\n".join([*body, generate_text(50 + i, 3)]) for i in range(8)]
    unrelated = [generate_text(80 + i, 30) for i in range(10)]
    with_shared_line = [f"{text}\n{body[0]}" for text in unrelated[:5]]
    texts = [
        f"Home | About\n{text}"
        for text in near_duplicates + with_shared_line + unrelated[5:]
    ]
    result, templates = remove_recurring_lines(
        corpora.create_texts_df(spark, texts), group_near_copies=True
    )
    assert (
        result
        == [text.removeprefix(f"{body[0]}\n") for text in near_duplicates] + unrelated
    )
    assert templates == {"Home | About": 11, body[0]: 6}


def test_removes_templates_from_unrelated_texts_that_are_mostly_boilerplate(
    spark, tmp_path
):
    def make_listing(seed):
        seller, town, buyer = generate_text(seed, 3).split()
        return f"Sold by {seller} and sent from {town} today\nLast seen by {buyer} an hour ago"

    bodies = [generate_text(100 + i, 2) for i in range(8)]
    rows = [
        (i, f"{make_listing(i)}\n{text}", "aa", "s0") for i, text in enumerate(bodies)
    ]
    docs = corpora.create_documents_df(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report_df = reports.line_dedup(spark, str(tmp_path))
    assert sorted(map(tuple, report_df.collect())) == [
        (i, text, 2) for i, text in enumerate(bodies)
    ]
    cleaned_df = corpus_pipeline.drop_recurring_lines(spark, docs, str(tmp_path))
    assert corpora.collect_column(cleaned_df, "text") == bodies


def test_edge_case_rows_are_unchanged(spark, odd_docs):
    boilerplate_rows = [
        (100 + i, "\n" * i + "just boilerplate", None, None) for i in range(5)
    ]
    docs = odd_docs.union(
        corpora.with_conflicting_columns(
            corpora.create_documents_df(spark, boilerplate_rows)
        )
    )
    result = find_recurring_lines(docs).remove_from(docs)
    assert result.columns == docs.columns
    changed_df = result.where("n_lines_dropped > 0")
    assert corpora.collect_column(changed_df, "text") == [
        "",
        "",
        "\n",
        "\n\n",
        "\n\n\n",
    ]
    unchanged_rows = (
        result.where("n_lines_dropped = 0").drop("n_lines_dropped").collect()
    )
    assert sorted(unchanged_rows, key=str) == sorted(
        odd_docs.drop("n_lines_dropped").collect(), key=str
    )


def test_empty_table_and_invalid_options(no_docs):
    assert remove_recurring_lines(no_docs) == ([], {})
    with pytest.raises(InputError):
        find_recurring_lines(no_docs, min_documents=1)


def test_report_drops_common_lines_with_few_false_positives(spark, sample_dir):
    texts = (
        corpora.read_sample_table(sample_dir, "documents")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    texts_by_line = {}
    for text in set(texts):
        for line in text.split("\n"):
            texts_by_line.setdefault(line, set()).add(text)
    result = corpora.collect_column(reports.line_dedup(spark, sample_dir), "text")
    retained_lines = {line for text in result for line in text.split("\n")}
    common_lines = {
        line
        for line, matches in texts_by_line.items()
        if line.strip() and len(matches) >= 8
    }
    unique_lines = {
        line for line, matches in texts_by_line.items() if len(matches) == 1
    }
    assert (
        len(result) == len(texts) and common_lines and not common_lines & retained_lines
    )
    assert len(unique_lines - retained_lines) < 0.002 * len(unique_lines)
