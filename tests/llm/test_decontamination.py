from __future__ import annotations

import random

import pytest

from clickloom.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    generate_words,
    text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(content, items, window):
    words = content.split()
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        size = min(window, len(item.split()))
        ngrams = [
            item.split()[i : i + size] for i in range(len(item.split()) - size + 1)
        ]
        for start in range(len(words)):
            if size and words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(matched_item_ids),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_contamination_matches_brute_force_across_block_sizes(table, block_bytes):
    rng = random.Random(0)
    docs = [(i, " ".join(rng.choices("abcdx", k=rng.randrange(60)))) for i in range(80)]
    items = [
        (i, " ".join(rng.choices("abcd", k=size)))
        for i, size in enumerate([0, 2, 3, 4, 5, 9, 30, 30])
    ]
    rows = find_contamination(
        table(DOCS_SCHEMA, *docs), table(ITEMS_SCHEMA, *items), 4, block_bytes
    ).collect()
    actual = {
        r.doc_id: (
            r.n_words,
            r.n_hit,
            [i for span in r.spans for i in range(*span)],
            r.item_ids,
        )
        for r in rows
    }
    assert actual == {
        doc_id: brute_force_contamination(content, items, 4) for doc_id, content in docs
    }


def test_handles_edge_case_rows_and_match_at_end_of_long_text(table):
    passage = generate_words("quote", 12)
    items = table(
        ITEMS_SCHEMA,
        (1, text(passage)),
        (1, text(passage)),
        (2, None),
        (3, "?!"),
        (None, "Öl, 2!"),
    )
    long_text = (
        text(generate_words("long", 400_000)) + "\n" + "--".join(passage).upper()
    )
    rows = [
        (1, long_text),
        (2, text(passage[:9])),
        (3, None),
        (4, ""),
        (4, ""),
        (None, "Öl 2"),
        (5, "öl 2"),
    ]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, *rows))
    actual = [
        (row.doc_id, row.n_hit, row.item_ids)
        for row in find_contamination(docs, items).collect()
    ]
    assert actual == [
        (1, 12, [1]),
        (2, 0, []),
        (3, 0, []),
        (4, 0, []),
        (4, 0, []),
        (None, 2, []),
        (5, 0, []),
    ]
    filtered_df = decontaminate(docs, items, block_bytes=50)
    assert filtered_df.dtypes == docs.dtypes and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [2, 3, 4, 4, 5]


def test_finds_longest_match_per_item(table):
    docs = table(
        DOCS_SCHEMA, (9, "b c d"), (4, "x a b x b c d x b c d"), (5, "e"), (6, None)
    )
    items = table(ITEMS_SCHEMA, (1, "a b c d e"), (2, "nowhere"), (3, "q e"))
    assert sorted(find_longest_matches(docs, items).collect()) == [
        (1, 3, 4, 4, 1),
        (3, 1, 5, 0, 1),
    ]


def test_empty_tables(table):
    assert find_contamination(
        table(DOCS_SCHEMA), table(ITEMS_SCHEMA, (1, "a"))
    ).isEmpty()
    assert find_contamination(
        table(DOCS_SCHEMA, (1, "a b")), table(ITEMS_SCHEMA)
    ).collect() == [(1, 2, 0, [], [])]
