from __future__ import annotations

import random

import pytest

from clickloom.llm.substring_dedup import (
    deduplicate_substrings_with_stats,
    deduplicate_substrings,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    generate_words,
    text,
    with_conflicting_columns,
)


def brute_force_substring_dedup(docs, window):
    seen, result = set(), {}
    for doc_id, content in sorted(docs):
        words, removed_positions = (content or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        result[doc_id] = (
            len(words),
            len(removed_positions),
            [word for pos, word in enumerate(words) if pos not in removed_positions],
        )
    return result


def collect_results(result_df):
    return {
        row.doc_id: (row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in result_df.collect()
    }


@pytest.mark.parametrize("window", [1, 6])
def test_small_vocabulary_texts_match_brute_force(table, window):
    rng = random.Random(window)
    docs = [
        (rng.getrandbits(40) - 2**39, " ".join(rng.choices("abA", k=rng.randrange(40))))
        for _ in range(60)
    ]
    assert collect_results(
        deduplicate_substrings_with_stats(
            table(DOCS_SCHEMA, *docs), window, shard_words=800
        )
    ) == brute_force_substring_dedup(docs, window)


def test_frequent_passages_and_edge_cases_match_brute_force_without_broadcasts(
    table, large_tables
):
    large_tables()
    shared_passage = generate_words("shared", 55)
    long_doc = generate_words("long", 150_000)
    docs = [
        (
            i,
            text(
                generate_words(i, 25),
                shared_passage[i % 7 :],
                generate_words(-i - 1, i % 30),
            ),
        )
        for i in range(150)
    ]
    docs += [(200 + i, text(generate_words("copy", 30))) for i in range(100)]
    edge_cases = [
        None,
        "",
        " \n",
        "x " * 21,
        "x " * 3000,
        "a b c " * 40,
        text(long_doc, long_doc[70_000:70_020]),
        "\xa0\x00é " * 25,
    ]
    docs += list(enumerate(edge_cases, 400))
    assert collect_results(
        deduplicate_substrings_with_stats(table(DOCS_SCHEMA, *docs), shard_words=4000)
    ) == brute_force_substring_dedup(docs, 20)


def test_preserves_remaining_whitespace_and_other_columns(table):
    docs_df = with_conflicting_columns(
        table(
            DOCS_SCHEMA,
            (1, " a b\nc "),
            (2, "x\n\na  b c\ty\tz"),
            (3, "a b c"),
            (4, "w\na b c\n"),
            (5, None),
            (6, ""),
        )
    )
    deduplicated_df = deduplicate_substrings(docs_df, window=3)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert {row.doc_id: row.text for row in deduplicated_df.collect()} == {
        1: " a b\nc ",
        2: "x\n\ny\tz",
        4: "w",
        5: None,
        6: "",
    }
    assert {value for row in deduplicated_df.collect() for value in row[2:]} == {"own"}


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(table):
    docs_df = table(
        DOCS_SCHEMA,
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c d"),
        (7, "p q r s"),
        (7, "o p q r"),
    )
    removed_counts = sorted(
        (row.doc_id or 0, row.n_removed)
        for row in deduplicate_substrings_with_stats(docs_df, window=3).collect()
    )
    assert removed_counts == [(0, 3), (1, 0), (1, 0), (7, 0), (7, 3)]


def test_empty_input_returns_no_rows(table):
    assert deduplicate_substrings_with_stats(table(DOCS_SCHEMA)).isEmpty()
