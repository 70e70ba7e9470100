"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Both are row-wise and need no shuffle. A task splits a megabyte of text into words and encodes each
distinct word once. Each word is stored as a row of tokens and a contiguous row of merge ranks for
adjacent pairs. A step scans for the lowest rank, merges that pair and recomputes the two
neighbouring ranks. Steps are vectorised across all words with the same number of tokens.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.llm.bpe_words import build_char_class_table, word_offsets
from cohortcast.llm.frames import broadcast_model, with_struct_fields
from cohortcast.llm.text import (
    SLICE_SIZE,
    bounded_slices,
    split_bytes,
    map_texts,
    concat_ranges,
    utf8_buffers,
)

MAX_SHORT_WORD_LENGTH = 128
NO_MERGE = np.iinfo(np.int32).max

_WORD_END = re.compile(rb"(?<=[!-~])[ \n]")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and merges. Broadcast to executors; about the size of its file."""

    tokens: pa.Array
    special_ids: dict[bytes, int]
    byte_ids: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    kinds: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a byte-level BPE file in the ``tokenizers`` format from a path on the driver.

        Truncation and padding are ignored. Any other setting that changes the ids is rejected.
        """
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_level_alphabet()
        special_ids = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_token = {token_id: token for token, token_id in special_ids.items()}
        for token, token_id in ids.items():
            if token_id not in id_to_token:
                id_to_token[token_id] = token.translate(char_to_byte).encode("latin-1")
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pairs = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        order = np.argsort(pairs)
        return cls(
            pa.array(
                [
                    id_to_token.get(token_id, b"")
                    for token_id in range(max(id_to_token) + 1)
                ]
            ),
            special_ids,
            np.array([ids[char] for char in alphabet], np.int32),
            np.append(pairs[order], np.iinfo(np.int64).max),
            np.append(order, NO_MERGE).astype(np.int32),
            np.array([ids[left + right] for left, right in merges], np.int32),
            build_char_class_table(),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` if it has none."""
        pairs = np.int64(left) << 32 | right
        indices = self.sorted_pairs.searchsorted(pairs)
        return np.where(
            self.sorted_pairs[indices] == pairs, self.pair_ranks[indices], NO_MERGE
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Encode each text into token ids, adding or replacing the column ``output``.

    Special tokens that appear in a text map to their ids; none are inserted. Null and empty texts
    produce no tokens. Rows are independent, so duplicates are preserved, other columns pass through
    and empty input gives empty output. Texts and words are never truncated.
    """
    bc_vocab = broadcast_model(docs.sparkSession, vocabulary)
    ids = map_texts(
        lambda texts: encode_texts(texts, bc_vocab.value), "array<int>", text
    )
    return docs.withColumn(output, ids)


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode each list of token ids, including special tokens, into the column ``output``.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD. Rows and other columns are handled as in ``encode``.
    """
    bc_tokens = broadcast_model(docs.sparkSession, vocabulary.tokens)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in bounded_slices(
                id_lists.value_lengths().fill_null(0).to_numpy() + 1
            ):
                yield decode_token_ids(id_lists[chunk], bc_tokens.value)

    return docs.withColumn(output, F.arrow_udf(decode_batches, "string")(ids))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Encode and then decode in a single UDF, which uses one Python worker instead of two.

    Adds or replaces ``token_ids``, ``decoded`` and ``ids_sha256``, the checksum of the ids in the
    token file format (little-endian unsigned 32-bit integers).
    """
    bc_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        id_lists = encode_texts(texts, bc_vocab.value)
        checksums = [
            sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in id_lists
        ]
        fields = [
            id_lists,
            decode_token_ids(id_lists, bc_vocab.value.tokens),
            pa.array(checksums),
        ]
        return pa.StructArray.from_arrays(
            fields, ["token_ids", "decoded", "ids_sha256"]
        )

    schema = "token_ids array<int>, decoded string, ids_sha256 string"
    return with_struct_fields(docs, map_texts(encode_and_decode, schema, text))


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, chunk_size: int = SLICE_SIZE
) -> pa.Array:
    """Return a list of token ids for each text.

    Very long texts are split at a word boundary about every ``chunk_size`` bytes, so encoding
    needs little memory beyond the text and its ids.
    """
    data, text_offsets = utf8_buffers(texts)
    split_offsets = [0]
    if not any(re.search(rb"\s", token) for token in vocabulary.special_ids):
        while match := _WORD_END.search(data.data, split_offsets[-1] + chunk_size):
            split_offsets.append(match.start())
    offsets = np.union1d(text_offsets, split_offsets)
    ids, counts = [np.empty(0, np.int32)], [[0]]
    for batch in bounded_slices(np.diff(offsets), chunk_size):
        bounds = offsets[batch.start : batch.stop + 1]
        batch_ids, batch_counts = _encode_chunks(
            data[bounds[0] : bounds[-1]], bounds - bounds[0], vocabulary
        )
        ids.append(batch_ids)
        counts.append(batch_counts)
    ends = np.cumsum(np.concatenate(counts))[np.searchsorted(offsets, text_offsets)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(ids))


def decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each list of token ids into a string."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(tokens))
    data, offsets = utf8_buffers(
        tokens.take(pa.array(ids, mask=is_unknown)).fill_null(b"")
    )
    ends = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()))
    texts = split_bytes(data, offsets[ends]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _encode_chunks(
    data: np.ndarray, text_offsets: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of consecutive text chunks and each chunk's token count."""
    specials = _find_special_tokens(data, text_offsets, vocabulary.special_ids)
    offsets = word_offsets(data, text_offsets, specials[:, :2], vocabulary.kinds)
    words = split_bytes(data, offsets).dictionary_encode()
    ids, starts, lengths = _encode_words(words.dictionary, vocabulary)

    word_indices = words.indices.to_numpy()
    starts = starts[word_indices]
    lengths = lengths[word_indices]
    special_words = np.searchsorted(offsets, specials[:, 0])
    starts[special_words], lengths[special_words] = (
        len(ids) + np.arange(len(specials)),
        1,
    )
    ids = np.append(ids, specials[:, 2].astype(np.int32))

    ends = np.append(0, np.cumsum(lengths))[np.searchsorted(offsets, text_offsets)]
    return ids[concat_ranges(starts, lengths)], np.diff(ends)


def _find_special_tokens(
    data: np.ndarray, text_offsets: np.ndarray, special_ids: dict[bytes, int]
) -> np.ndarray:
    """Return the start, end and id of each special token, using leftmost-longest matching."""
    longest_first = sorted(special_ids, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)")
    matches = [
        (*match.span(), special_ids[bytes(match[0])])
        for start, stop in zip(text_offsets, text_offsets[1:])
        for match in pattern.finditer(data.data, start, stop)
    ]
    return np.array(matches, np.int64).reshape(-1, 3)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Return a flat array of token ids, with each word's start offset and token count."""
    data, offsets = utf8_buffers(words)
    byte_ids = vocabulary.byte_ids[data]
    sizes = np.diff(offsets)
    encoded = [
        (
            [word],
            _merge_long_word(byte_ids[offsets[word] : offsets[word + 1]], vocabulary)[
                None
            ],
        )
        for word in np.flatnonzero(sizes > MAX_SHORT_WORD_LENGTH)
    ]
    byte_ranks = vocabulary.ranks(vocabulary.byte_ids[:, None], vocabulary.byte_ids)
    initial_ranks = byte_ranks[data[:-1], data[1:]]

    max_width = sizes[sizes <= MAX_SHORT_WORD_LENGTH].max(initial=1)
    word_indices = np.empty(0, np.int64)
    tokens, ranks = np.empty((0, max_width), np.int32), np.empty(
        (0, max_width - 1), np.int32
    )
    for width in range(max_width, 0, -1):
        new_indices = np.flatnonzero(sizes == width)
        positions = offsets[new_indices, None] + np.arange(width)
        word_indices = np.append(word_indices, new_indices)
        tokens = np.vstack([tokens, byte_ids[positions]])
        ranks = np.vstack([ranks, initial_ranks[positions[:, :-1]]])
        if width == 1:
            encoded.append((word_indices, tokens))
            break
        best_pos = ranks.argmin(axis=1)
        is_done = ranks[np.arange(len(ranks)), best_pos] == NO_MERGE
        encoded.append((word_indices[is_done], tokens[is_done]))
        word_indices = word_indices[~is_done]
        tokens, ranks = _merge_at(
            tokens[~is_done], ranks[~is_done], best_pos[~is_done], vocabulary
        )

    starts = np.empty_like(sizes)
    lengths = np.empty_like(sizes)
    n_tokens = 0
    for word_indices, tokens in encoded:
        starts[word_indices] = n_tokens + tokens.shape[1] * np.arange(len(tokens))
        lengths[word_indices] = tokens.shape[1]
        n_tokens += tokens.size
    return np.concatenate([tokens.ravel() for _, tokens in encoded]), starts, lengths


def _merge_at(
    tokens: np.ndarray, ranks: np.ndarray, pos: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the token pair at ``pos`` in each word and recompute the two neighbouring ranks."""
    n_words, n_pairs = ranks.shape
    words = np.arange(n_words)
    tokens[words, pos] = vocabulary.merged_ids[ranks[words, pos]]
    tokens = np.delete(tokens, words * (n_pairs + 1) + pos + 1).reshape(
        n_words, n_pairs
    )
    ranks = np.delete(ranks, words * n_pairs + pos).reshape(n_words, n_pairs - 1)
    for neighbour in (pos - 1, pos):
        rows = np.flatnonzero((neighbour >= 0) & (neighbour < n_pairs - 1))
        cols = neighbour[rows]
        ranks[rows, cols] = vocabulary.ranks(tokens[rows, cols], tokens[rows, cols + 1])
    return tokens, ranks


def _merge_long_word(byte_ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges using a heap, because rescanning a long word would take quadratic time."""
    tokens, size = byte_ids.tolist(), len(byte_ids)
    ranks = [*vocabulary.ranks(byte_ids[:-1], byte_ids[1:]).tolist(), NO_MERGE]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
    rank_cache: dict[tuple[int, int], int] = {}
    while heap:
        rank, pos = heapq.heappop(heap)
        if rank != ranks[pos]:
            continue
        removed_pos = next_pos[pos]
        tokens[pos], tokens[removed_pos] = int(vocabulary.merged_ids[rank]), None
        ranks[pos] = ranks[removed_pos] = NO_MERGE
        next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
        for left in (prev_pos[pos], pos):
            if left >= 0 and next_pos[left] < size:
                pair = tokens[left], tokens[next_pos[left]]
                if pair not in rank_cache:
                    rank_cache[pair] = int(vocabulary.ranks(*pair))
                ranks[left] = rank_cache[pair]
                if ranks[left] != NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
    return np.array([token for token in tokens if token is not None], np.int32)


def _byte_level_alphabet() -> list[str]:
    """Return each byte's character in vocabulary files: itself if visible, else U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(placeholders) for c in characters
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            added.get(option)
            for added in config["added_tokens"]
            for option in token_options
        )
    ):
        raise InputError(
            "only byte-level BPE without normalisation or other options is supported"
        )
