"""Remove boilerplate lines that match a template recurring across the documents of a corpus.

Lines are parsed like log messages, using a fixed-depth parse tree. Obvious variables are masked,
and each line is routed to a leaf by its token count and leading tokens. There it either merges into
the most similar template, replacing mismatched tokens with ``<*>``, or starts a new template.

The tree is never materialised: a line's path serves as its shuffle key. Lines are deduplicated
before matching, and oversized leaves are salted to spread them across tasks.

A large corpus has enough texts and lines for 64-bit hashes to collide. Texts and templates are
therefore keyed by digest, and lines by a composite key of line hash and leaf hash.
"""

from __future__ import annotations

import heapq
import re
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortcast.errors import InputError
from cohortcast.llm.frames import same_name_join_keys, lookup_join, unique_column_name
from cohortcast.llm.groups import map_groups
from cohortcast.llm.simhash import near_duplicate_groups
from cohortcast.llm.text import as_bytes, text_digest, map_texts
from cohortcast.sources.scratch import Scratch, StoredTable, store

WILDCARD = "<*>"
MIN_DOCUMENTS = 5
LEADING_TOKENS = 2
SIMILARITY = 0.7
LEAF_CAPACITY = 2048

_PARSED_LINE_TYPE = pa.struct(
    {
        "line_no": pa.int32(),
        "n_tokens": pa.int32(),
        "leaf": pa.int64(),
        "line": pa.string(),
    }
)
_VARIABLE_MARKERS = b"0123456789@/"
_VARIABLE = re.compile(rb"[0-9@]|://")


@dataclass(frozen=True)
class RecurringLines:
    """The recurring templates of a corpus and the matching line numbers in each text."""

    templates: DataFrame
    line_numbers: StoredTable

    def remove_from(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Remove the matched lines from the corpus, and add or overwrite ``n_lines_dropped``.

        The remaining lines keep their order and bytes. All rows and other columns are preserved: a
        null text stays null, and a text with all its lines removed becomes an empty string.
        """
        lookup_col = unique_column_name(docs, "_recurring")
        joined = lookup_join(
            docs, self.line_numbers, {"text_key": text_digest(text)}, lookup_col
        )
        to_drop = F.col(lookup_col)["line_numbers"]
        cleaned = F.when(to_drop.isNull(), F.col(text)).otherwise(
            _remove_lines(text, to_drop)
        )
        n_dropped = F.coalesce(F.array_size(to_drop), F.lit(0)).cast("long")
        return joined.withColumns({text: cleaned, "n_lines_dropped": n_dropped}).drop(
            lookup_col
        )


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    similarity: float = SIMILARITY,
    leading_tokens: int = LEADING_TOKENS,
    group_near_copies: bool = False,
    leaf_capacity: int = LEAF_CAPACITY,
    *,
    text: str = "text",
) -> RecurringLines:
    """Find the line templates that occur in at least ``min_documents`` distinct texts.

    Texts are split on line feeds and tokenised on whitespace. Tokens containing a digit, ``@`` or
    ``://`` are masked, unless that would mask most of the line. A line merges into the template in
    its leaf with the most matching tokens (the oldest on a tie), provided the matching fraction is
    at least ``similarity``. Lines are processed by descending frequency and then lexicographically,
    regardless of partitioning.

    A leaf with more than ``leaf_capacity`` distinct lines is matched in salted partitions, whose
    templates are then grouped by shared token bands and matched again. Oversized groups are split
    by further bands, so similar templates are always compared, however rare they are.

    With ``group_near_copies``, texts linked by ``near_duplicate_groups`` count as one document.
    Content specific to such a group is then preserved for near-duplicate removal to deduplicate. A
    template that still recurs is removed from every text that contains it.

    Identical texts, including duplicate rows, count once and get the same result. Null texts, empty
    texts and blank lines match no template. Texts and lines are never truncated, other columns are
    ignored, and empty input yields no templates.
    """
    if (
        min_documents < 2
        or not 0 < similarity <= 1
        or leading_tokens < 0
        or leaf_capacity < 2
    ):
        raise InputError(
            "need min_documents >= 2, leaf_capacity >= 2 and 0 < similarity <= 1"
        )
    parse = partial(_parse_texts, leading_tokens)
    schema = "array<struct<line_no: int, n_tokens: int, leaf: long, line: string>>"
    lines = docs.select(text_digest(text), map_texts(parse, schema, text)).toDF(
        "text_key", "lines"
    )
    lines = lines.select("text_key", F.inline("lines")).withColumn(
        "line_key", F.xxhash64("line")
    )

    with Scratch(docs.sparkSession) as scratch:
        line_locations = scratch.store(lines.drop("line")).frame
        distinct_lines = _frequent_leaf_lines(
            lines, line_locations, min_documents, scratch
        )
        matches = _match_templates(distinct_lines, similarity, leaf_capacity, scratch)
        matches = matches.withColumn("template_key", text_digest("template"))
        occurrences = _template_occurrences(line_locations, matches, scratch)
        to_count = (
            _rekey_by_duplicate_group(occurrences, docs, text, scratch)
            if group_near_copies
            else occurrences
        )
        recurring = scratch.store(_recurring(to_count, min_documents))
        to_drop = lookup_join(
            occurrences, recurring, same_name_join_keys("template_key"), how="semi"
        )

        templates = lookup_join(
            matches, recurring, same_name_join_keys("template_key"), how="inner"
        )
        line_numbers = F.array_sort(F.collect_set("line_no")).alias("line_numbers")
        return RecurringLines(
            store(templates.select("template", "found.n_documents").distinct()).frame,
            store(to_drop.groupBy("text_key").agg(line_numbers)),
        )


def _parse_texts(leading_tokens: int, texts: pa.Array) -> pa.Array:
    """Parse each text's non-blank lines: mask variables, normalise whitespace and assign a leaf."""
    wildcard, parsed = WILDCARD.encode(), []
    for text in as_bytes(texts):
        parsed.append([])
        for line_no, line in enumerate(text.split(b"\n")):
            tokens = line.split()
            if len(line.translate(None, _VARIABLE_MARKERS)) < len(line):
                masked = [
                    wildcard if _VARIABLE.search(token) else token for token in tokens
                ]
                tokens = masked if 2 * masked.count(wildcard) <= len(tokens) else tokens
            if tokens:
                leaf = (
                    xxh64_intdigest(b" ".join(tokens[:leading_tokens]), len(tokens))
                    >> 1
                )
                parsed[-1].append((line_no, len(tokens), leaf, b" ".join(tokens)))
    return pa.array(parsed, pa.list_(_PARSED_LINE_TYPE))


def _frequent_leaf_lines(
    lines: DataFrame, line_locations: DataFrame, min_documents: int, scratch: Scratch
) -> DataFrame:
    """Count each distinct line as ``weight``, in leaves with at least ``min_documents`` lines."""
    frequent_leaves = scratch.store(
        line_locations.groupBy("leaf").count().where(F.col("count") >= min_documents)
    )
    lines = lines.select("leaf", "n_tokens", "line")
    filtered = lookup_join(
        lines,
        frequent_leaves,
        same_name_join_keys("leaf"),
        how="semi",
        keys=line_locations,
    )
    return scratch.store(
        filtered.groupBy(*filtered.columns).agg(F.count("*").alias("weight"))
    ).frame


def _match_templates(
    lines: DataFrame, similarity: float, capacity: int, scratch: Scratch
) -> DataFrame:
    """Return the ``leaf`` and ``template`` of each distinct ``line``.

    The salted partitions of an oversized leaf produce draft templates independently, and a second
    pass merges them. With one more band than the allowed token mismatches, two similar drafts agree
    on at least one whole band, so they share a group. Each takes the match with the most support.
    """
    first_pass = _match_in_pieces(lines, similarity, capacity, scratch)
    salted = first_pass.where("is_split")
    if salted.isEmpty():
        return first_pass.select("leaf", "line", "template")

    drafts = salted.groupBy("leaf", "n_tokens", F.col("template").alias("line"))
    drafts = scratch.store(drafts.agg(F.sum("weight").alias("weight"))).frame
    second_pass = _match_draft_templates(drafts, similarity, capacity, scratch)
    best_template = F.max(F.struct("support", "template"))["template"].alias("template")
    merged = scratch.store(second_pass.groupBy("line").agg(best_template))
    joined = lookup_join(first_pass, merged, {"line": F.col("template")})
    return joined.select(
        "leaf", "line", F.coalesce("found.template", "template").alias("template")
    )


def _match_draft_templates(
    drafts: DataFrame, similarity: float, capacity: int, scratch: Scratch
) -> DataFrame:
    """Return each ``line``'s ``template`` and ``support`` in every group it shares a band with.

    A group with more than ``capacity`` lines is split again on bands of its varying token
    positions, which gives strictly smaller groups. If too few positions vary to split on, all its
    lines are similar, and their common tokens form the template.
    """
    band_keys = map_texts(partial(_band_keys, similarity), "array<long>", "line")
    rows = drafts.withColumn("stretches", band_keys)
    small_groups = []
    uniform_matches = []
    while True:
        rows = scratch.store(
            _regroup_by_shared_bands(drafts, rows, capacity, scratch)
        ).frame
        small_groups.append(rows.where("NOT is_crowded").select(drafts.columns))
        oversized = rows.where("is_crowded")
        if oversized.isEmpty():
            break
        split_plan = scratch.store(_plan_group_splits(oversized, similarity))
        rows = lookup_join(
            oversized, split_plan, same_name_join_keys("leaf", "n_tokens"), how="inner"
        )
        is_uniform = F.isnull("found.parts")
        uniform_matches.append(
            rows.where(is_uniform).select("line", "found.template", "found.support")
        )
        rows = rows.where(~is_uniform).withColumn(
            "stretches", _part_keys("line", "found.parts")
        )

    candidates = reduce(DataFrame.unionByName, small_groups)
    if len(small_groups) > 1:
        candidates = scratch.store(candidates.distinct()).frame
    matches = _match_in_pieces(candidates, similarity, capacity, scratch)
    return reduce(
        DataFrame.unionByName,
        uniform_matches,
        matches.select("line", "template", "support"),
    )


def _regroup_by_shared_bands(
    lines: DataFrame, members: DataFrame, capacity: int, scratch: Scratch
) -> DataFrame:
    """Replicate each line to every group it shares a band with, using the group key as ``leaf``.

    ``members`` holds the lines' band keys (``stretches``) in each of their current groups. A long
    line has many bands, so grouping runs on hashes before any text is replicated. Bands unique to
    one line are dropped, and bands shared by exactly the same lines collapse into one group.
    """
    line_key = text_digest("line")
    line_bands = members.select("leaf", line_key.alias("line_key"), "stretches")
    leaf_band_keys = F.transform(
        "stretches", lambda band_key: F.xxhash64("leaf", band_key)
    )
    line_bands = scratch.store(
        line_bands.select("line_key", F.explode(leaf_band_keys).alias("stretch"))
    ).frame

    size = F.count("*").alias("size")
    group_key = F.bit_xor(F.xxhash64("line_key")).alias("leaf")
    shared_bands = scratch.store(
        line_bands.groupBy("stretch").agg(size, group_key).where("size > 1")
    )
    membership = F.struct(
        "found.leaf", (F.col("found.size") > capacity).alias("is_crowded")
    )
    memberships = lookup_join(
        line_bands, shared_bands, same_name_join_keys("stretch"), how="inner"
    ).groupBy("line_key")
    memberships = scratch.store(
        memberships.agg(F.collect_set(membership).alias("groups"))
    )
    joined = lookup_join(lines, memberships, {"line_key": line_key}, how="inner")
    return joined.select(F.inline("found.groups"), "n_tokens", "line", "weight")


def _plan_group_splits(oversized: DataFrame, similarity: float) -> DataFrame:
    """Return each group's common ``template``, ``support`` and bands to split on (``parts``)."""
    group_cols = ["leaf", "n_tokens"]
    tokens = oversized.select(*group_cols, "weight", F.posexplode(F.split("line", " ")))
    token_counts = tokens.groupBy(*group_cols, "pos", F.col("col").alias("token")).agg(
        F.count("*").alias("n_lines"), F.sum("weight").alias("weight")
    )
    position_stats = token_counts.groupBy(*group_cols, "pos").agg(
        F.when(F.count("*") == 1, F.min("token")).otherwise(WILDCARD).alias("token"),
        F.log(F.pow(F.sum("n_lines"), 2) / F.sum(F.pow("n_lines", 2))).alias("entropy"),
        F.sum("weight").alias("weight"),
    )
    sorted_stats = F.array_sort(
        F.collect_list(F.struct("pos", "token", "entropy"))
    ).alias("at")
    groups = position_stats.groupBy(*group_cols).agg(
        sorted_stats, F.max("weight").alias("support")
    )

    def assign_bands(entropies: pa.Array) -> pa.Array:
        bands = [_partition_positions(row, similarity) for row in entropies.to_pylist()]
        return pa.array(bands, pa.list_(pa.list_(pa.int32())))

    bands = F.arrow_udf(assign_bands, "array<array<int>>")("at.entropy").alias("parts")
    return groups.select(
        *group_cols, F.array_join("at.token", " ").alias("template"), "support", bands
    )


def _partition_positions(
    entropies: list[float], similarity: float
) -> list[list[int]] | None:
    """Partition the varying positions into one more band than the allowed token mismatches.

    Return None if too few positions vary. Bands are balanced by entropy, since a low-entropy band
    would produce another oversized group.
    """
    n_bands = _max_token_mismatches(len(entropies), similarity) + 1
    varying = [position for position, entropy in enumerate(entropies) if entropy > 0]
    if len(varying) < n_bands:
        return None
    bands = [[] for _ in range(n_bands)]
    entropy_heap = [(0.0, band) for band in range(n_bands)]
    for position in sorted(varying, key=lambda position: -entropies[position]):
        band_entropy, band = entropy_heap[0]
        bands[band].append(position)
        heapq.heapreplace(entropy_heap, (band_entropy + entropies[position], band))
    return bands


def _part_keys(line: str, bands: str) -> Column:
    """Return one hash key per band, computed from the line's tokens at that band's positions."""

    def hash_bands(tokens: Column) -> Column:
        return F.transform(
            bands,
            lambda band: F.xxhash64(band, F.transform(band, lambda pos: tokens[pos])),
        )

    return F.transform(F.array(F.split(line, " ")), hash_bands)[0]


def _match_in_pieces(
    lines: DataFrame, similarity: float, capacity: int, scratch: Scratch
) -> DataFrame:
    """Add each line's template and its total weight, salting leaves that exceed ``capacity``."""
    salt_counts = lines.groupBy("leaf").agg(
        F.ceil(F.count("*") / capacity).alias("n_pieces")
    )
    rows = lookup_join(
        lines,
        scratch.store(salt_counts.where("n_pieces > 1")),
        same_name_join_keys("leaf"),
    )
    salt = F.coalesce(F.pmod(F.xxhash64("leaf", "line"), "found.n_pieces"), F.lit(0))
    rows = rows.select(
        *lines.columns, salt.alias("piece"), F.isnotnull("found").alias("is_split")
    )
    schema = f"{rows.schema.toDDL()}, template string, support long"
    kernel = partial(_match_leaves, similarity)
    sort_order = [F.desc("weight"), "line"]
    matched = map_groups(
        rows, ["leaf", "n_tokens", "piece"], kernel, schema, sort_order
    )
    return scratch.store(matched).frame


def _match_leaves(
    similarity: float, lines: pa.Table, offsets: np.ndarray
) -> list[pa.RecordBatch]:
    token_lists = pc.split_pattern(lines["line"].combine_chunks(), " ")
    tokens = pa.concat_arrays(
        [pa.array([WILDCARD], token_lists.type.value_type), token_lists.flatten()]
    )
    tokens = tokens.dictionary_encode()
    token_ids = tokens.indices.to_numpy()[1:].copy()
    line_offsets = token_lists.offsets.to_numpy()
    support = lines["weight"].to_numpy().copy()
    for start, stop in zip(offsets, offsets[1:]):
        leaf_tokens = token_ids[line_offsets[start] : line_offsets[stop]].reshape(
            stop - start, -1
        )
        template_ids = _generalise(leaf_tokens, similarity)
        support[start:stop] = np.bincount(template_ids, support[start:stop])[
            template_ids
        ]
    templates = pa.ListArray.from_arrays(
        line_offsets, tokens.dictionary.take(token_ids).cast(pa.string())
    )
    lines = lines.append_column("template", pc.binary_join(templates, " "))
    return lines.append_column("support", pa.array(support)).to_batches()


def _generalise(lines: np.ndarray, similarity: float) -> np.ndarray:
    """Overwrite each row of token ids with its template (0 is ``<*>``) and return template ids."""
    min_matches = lines.shape[1] - _max_token_mismatches(lines.shape[1], similarity)
    templates = lines.copy()
    template_ids = np.zeros(len(lines), np.int64)
    n_templates = 1
    for row, line in enumerate(lines[1:], 1):
        is_match = templates[:n_templates] == line
        match_counts = is_match.sum(axis=1)
        best = match_counts.argmax()
        if match_counts[best] >= min_matches:
            templates[best] *= is_match[best]
        else:
            best, n_templates = n_templates, n_templates + 1
            templates[best] = line
        template_ids[row] = best
    lines[:] = templates[template_ids]
    return template_ids


def _max_token_mismatches(n_tokens: int, similarity: float) -> int:
    return int(n_tokens * (1 - similarity) + 1e-9)


def _band_keys(similarity: float, lines: pa.Array) -> pa.Array:
    """Split each line's tokens into interleaved bands and return one hash key per band."""
    keys = []
    for tokens in map(bytes.split, as_bytes(lines)):
        n_bands = _max_token_mismatches(len(tokens), similarity) + 1
        keys.append(
            [
                xxh64_intdigest(b" ".join(tokens[i::n_bands]), i) >> 1
                for i in range(n_bands)
            ]
        )
    return pa.array(keys, pa.list_(pa.int64()))


def _template_occurrences(
    line_locations: DataFrame, matches: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the template key of each matched line, by text key and line number."""
    template_keys = matches.select(
        "leaf", F.xxhash64("line").alias("line_key"), "template_key"
    )
    occurrences = lookup_join(
        line_locations,
        scratch.store(template_keys),
        same_name_join_keys("leaf", "line_key"),
        how="inner",
    )
    return scratch.store(
        occurrences.select("text_key", "line_no", "n_tokens", "found.template_key")
    ).frame


def _recurring(occurrences: DataFrame, min_documents: int) -> DataFrame:
    counts = occurrences.groupBy("template_key").agg(
        F.count_distinct("text_key").alias("n_documents")
    )
    return counts.where(F.col("n_documents") >= min_documents)


def _rekey_by_duplicate_group(
    occurrences: DataFrame, docs: DataFrame, text: str, scratch: Scratch
) -> DataFrame:
    """Rekey ``occurrences`` so that all texts in a near-duplicate group share one ``text_key``."""
    groups = near_duplicate_groups(
        docs.select(text_digest(text), text).toDF("doc_id", "text")
    )
    duplicates = (
        groups.where("doc_id <> component_id")
        .select("doc_id", "component_id")
        .distinct()
    )
    occurrences = lookup_join(
        occurrences, scratch.store(duplicates), {"doc_id": F.col("text_key")}
    )
    return occurrences.withColumn(
        "text_key", F.coalesce("found.component_id", "text_key")
    ).drop("found")


def _remove_lines(text: str, line_numbers: Column) -> Column:
    """Return the text without the lines at ``line_numbers``, which must be sorted."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(line_numbers, lambda line_no: line_no + 1), 0
        )
        stops = F.array_append(line_numbers, F.array_size(lines))
        slices = F.zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
        return F.array_join(F.flatten(slices), "\n")

    # Bind the lines to a lambda variable so Spark splits the text once, not once per slice.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
