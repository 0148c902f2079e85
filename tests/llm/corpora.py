"""Helpers for building small test corpora. All words, including the insults, are synthetic."""

from __future__ import annotations

import random

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key label score spans hits cut shard_no variant count component_id digest line_no source rank".split()


def generate_words(
    seed: object,
    count: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo",
) -> list[str]:
    choices = random.Random(str(seed)).choices
    return ["".join(choices(syllables.split(), k=3)) for _ in range(count)]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_random_words(words: list[str], seed: object, num_edits: int) -> list[str]:
    positions = random.Random(str(seed)).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*",
        *[
            f"'own' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in docs.columns
        ],
    )
