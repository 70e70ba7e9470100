"""Operator settings shared by the corpus reports and the pipeline."""

from __future__ import annotations

import os

from cohortcast.errors import InputError
from cohortcast.llm.url_filter import ALLOW, BLOCK, glob_rule, site_rules

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGETS = (0.5, 1.0, 1.5)
MAX_PASSES = 2

N_SHARDS = 8

VECTOR_SCALE = 256
QUERY_INTERVAL = 50
N_NEIGHBOURS = 5

TOKENIZER_FILE = "byte_bpe_50k.json"

SITE_RULES = site_rules(
    [
        (ALLOW, "com", "/"),
        (BLOCK, "example.com", "/en/"),
        (ALLOW, "www.example.com", "/en/"),
        (BLOCK, "net", "/es/"),
        (BLOCK, "net", "/fr/"),
    ]
)

# When no site rule matches, block missing hosts, spam or tracking hosts, and non-page file types.
FALLBACK_RULES = [
    glob_rule(BLOCK, glob)
    for glob in (
        "",
        "/**",
        *(
            f"*{word}**"
            for word in ("ads-track", "adult-", "-bets", "casino", "-pills", "spam-")
        ),
        *(f"*/**.{ext}" for ext in ("css", "exe", "gif", "jpg", "js", "png", "zip")),
    )
]


def tokenizer_path(directory: str | None = None) -> str:
    """Return the vocabulary file path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"name the folder of {TOKENIZER_FILE}, or set TOKENIZER_DIR")
    return os.path.join(directory, TOKENIZER_FILE)
