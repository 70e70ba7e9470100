"""Allow or block URLs with glob rules, all matched at once by a bit-parallel automaton.

Each glob character maps to one bit of a state vector spanning as many 64-bit words as needed.
Each URL character costs one shift and a few masks (Shift-And), regardless of the number of rules
and without backtracking. The filter is a row-wise map and needs no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.llm.frames import broadcast_model, with_struct_fields
from cohortcast.llm.text import code_points, map_texts, null_to_empty

ALLOW, BLOCK = "allow", "block"
MAX_AUTOMATON_BYTES = 256 << 20
STATE_WORDS_PER_BATCH = 1 << 18

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GLOB_ELEMENT = re.compile(r"\\.|\*\*|.", re.DOTALL)


@dataclass(frozen=True)
class Rule:
    r"""An allow or block verdict for URLs whose concatenated host and path match any of ``globs``.

    ``?`` matches one character and ``*`` any sequence of characters, both excluding ``/``. ``**``
    matches any sequence, and ``\`` escapes the next character. Hosts are matched in lowercase.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]


def glob_rule(verdict: str, glob: str) -> Rule:
    """Build a rule from a single glob, using the glob as its name."""
    return Rule(glob, verdict, (glob,))


def site_rules(sites: Sequence[tuple[str, str, str]]) -> list[Rule]:
    """Build rules from (verdict, host, path prefix), longest first. Subdomains also match."""
    rules = []
    for verdict, host, path in sites:
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", host.encode().lower().decode() + path)
        suffixes = ("**",) if path else ("", "/**")
        globs = tuple(
            f"{prefix}{escaped}{suffix}" for prefix in ("", "*.") for suffix in suffixes
        )
        rules.append(Rule(host + path, verdict, globs))
    return sorted(rules, key=lambda rule: -len(rule.name))


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path that follow a URL's first ``://``."""
    host, path = (
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW, *, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the first matching ``rule``, and its ``verdict`` (or ``default``).

    Scheme, query and fragment are ignored. A URL that is null, empty or missing ``://`` has an
    empty host and path; long URLs are not truncated. Rows are processed independently, so
    duplicates are preserved and empty input returns no rows. Existing columns with the four output
    names are replaced, and all others pass through.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise InputError(f"a verdict is either {ALLOW} or {BLOCK}")
    rule_by_glob = [rule for rule in rules for _ in rule.globs]
    outcomes = pa.StructArray.from_arrays(
        [
            pa.array([*(rule.name for rule in rule_by_glob), None], pa.string()),
            pa.array([*(rule.verdict for rule in rule_by_glob), default]),
        ],
        ["rule", "verdict"],
    )
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    broadcast = broadcast_model(pages.sparkSession, (automaton, outcomes))

    def classify_batch(urls: pa.Array) -> pa.Array:
        matcher, outcome_by_glob = broadcast.value
        return outcome_by_glob.take(matcher.first_matches(urls.to_pylist()))

    host, path = host_and_path(url)
    parsed = pages.withColumns({"host": host, "path": path})
    outcome = map_texts(
        classify_batch, "rule string, verdict string", F.concat("host", "path")
    )
    return with_struct_fields(parsed, outcome)


class GlobAutomaton:
    """Globs compiled into the bitmasks of a single Shift-And automaton.

    Each glob has a start bit and one bit per character it consumes. A bit is set while the input
    read so far matches the glob up to that position; a star is a self-loop on the preceding bit.
    """

    def __init__(self, globs: Sequence[str]):
        tokenized = [_GLOB_ELEMENT.findall(glob) for glob in globs]
        self.alphabet = np.unique(code_points("/" + "".join(globs)))
        n_words = sum(len(tokens) + 1 for tokens in tokenized) // 64 + 1
        if 8 * n_words * (len(self.alphabet) + 6) > MAX_AUTOMATON_BYTES:
            raise InputError(
                "the rules are too many to broadcast; apply them in several passes"
            )
        symbols = {chr(code): symbol for symbol, code in enumerate(self.alphabet)}
        self.slash = symbols["/"]
        self.advance = np.zeros((len(symbols) + 1, n_words), np.uint64)
        self.stay = np.zeros((2, n_words), np.uint64)
        self.start, self.accept, any_character = np.zeros((3, n_words), np.uint64)
        wildcards = {"*": self.stay[0], "**": self.stay, "?": any_character}

        bit, last_bits = -1, []
        for tokens in tokenized:
            bit += 1
            _set_bit(self.start, bit)
            for token in tokens:
                bit += token not in ("*", "**")
                _set_bit(wildcards.get(token, self.advance[symbols[token[-1]]]), bit)
            _set_bit(self.accept, bit)
            last_bits.append(bit)
        self.advance[np.arange(len(self.advance)) != self.slash] |= any_character
        self.last_bits = np.array(last_bits, np.int64)

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of each text's first matching glob, or the glob count if none matches."""
        codes = code_points("".join(texts))
        symbols = np.searchsorted(self.alphabet, codes)
        symbols[self.alphabet.take(symbols, mode="clip") != codes] = len(self.alphabet)
        lengths = np.array([len(text) for text in texts], np.int64)
        starts = np.cumsum(lengths) - lengths
        longest_first = np.argsort(-lengths)

        matches = np.empty(len(texts), np.int64)
        batch_size = max(1, STATE_WORDS_PER_BATCH // len(self.start))
        for offset in range(0, len(texts), batch_size):
            rows = longest_first[offset : offset + batch_size]
            matches[rows] = self._first_accepted(
                self._run(symbols, starts[rows], lengths[rows])
            )
        return matches

    def _run(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final state for each text. Texts must be sorted by descending length."""
        states = np.tile(self.start, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            symbol = symbols[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self.stay[(symbol == self.slash).view(np.uint8)]
            state |= shifted & self.advance[symbol]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accept
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        lowest_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0, np.searchsorted(self.last_bits, lowest_bit), len(self.last_bits)
        )


def _set_bit(masks: np.ndarray, bit: int) -> None:
    masks[..., bit // 64] |= np.uint64(1 << bit % 64)
