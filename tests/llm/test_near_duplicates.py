from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import collect_list, sort_array

from clickloom.llm.components import connected_components
from clickloom.llm.lsh_forest import LshForest
from clickloom.llm.near_duplicates import NearDuplicateDetector
from clickloom.llm.shingles import ShingleSets
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_random_words,
    generate_words,
    text,
    with_conflicting_columns,
)


def find_connected_components(ids, edges):
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(docs, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, content in docs:
        words = (content or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return {
        (node, len(shingles[node]), root, node == root)
        for node, root in find_connected_components(shingles, edges).items()
    }


def generate_clustered_documents():
    """Generate a near-threshold cluster (many linked only via one hub), a chain, templated texts and edge cases."""
    base = generate_words("base", 150)
    chain = [generate_words("chain", 100)]
    contents = [text(base)] * 20 + [
        text(replace_random_words(base, i, 1 + i % 6)) for i in range(300)
    ]
    for i in range(40):
        chain.append(replace_random_words(chain[-1], f"c{i}", 2))
    contents += [text(words) for words in chain] + [
        text(generate_words("template", 40), generate_words(i, 25)) for i in range(150)
    ]
    long_doc = generate_words("long", 60_000)
    contents += [
        None,
        None,
        "",
        " ",
        "a",
        "A",
        "a b",
        "É",
        "é",
        "x x x x",
        "X\tx\nx",
        text(long_doc),
        text(long_doc[900:]),
    ]
    return list(zip(random.Random(0).sample(range(-500, 500), len(contents)), contents))


def test_groups_match_brute_force(table):
    docs = generate_clustered_documents()
    assert set(
        NearDuplicateDetector(3, 0.85).groups(table(DOCS_SCHEMA, *docs)).collect()
    ) == brute_force_near_duplicates(docs, 3, 85)


def test_groups_match_brute_force_with_small_blocks_and_no_broadcasts(
    table, large_tables
):
    large_tables()
    docs = generate_clustered_documents()
    detector = NearDuplicateDetector(forest=LshForest(capacity=8), block_bytes=100_000)
    assert set(
        detector.groups(table(DOCS_SCHEMA, *docs)).collect()
    ) == brute_force_near_duplicates(docs, 5, 80)


def test_drop_keeps_one_row_per_group_and_preserves_schema(table):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c x"),
        (4, None),
        (5, None),
        (None, "a b c d"),
    ]
    docs_df = with_conflicting_columns(table(DOCS_SCHEMA, *rows))
    deduplicated_df = NearDuplicateDetector(shingle_words=1).drop(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_empty_input_returns_no_rows(table):
    assert NearDuplicateDetector().groups(table(DOCS_SCHEMA)).isEmpty()


def test_minhash_signatures_approximate_jaccard_similarity():
    words = [f"w{i}" for i in range(1000)]
    signature_a, signature_b = ShingleSets.of(
        pa.array([text(words[:900]), text(words[100:])]), 1
    ).signatures(4000)
    assert abs(np.mean(signature_a == signature_b) - 0.8) < 0.02


def test_lsh_forest_increases_depth_in_dense_regions(table, setting):
    setting("spark.sql.execution.rangeExchange.sampleSizePerPartition", 1000)
    labels = [(1, i // 2, i) for i in range(200)] + [(2, 0, 0), (2, 1, 0)]
    signatures_df = table(
        "key long, signature binary",
        *enumerate(np.array(label, "<u2").tobytes() for label in labels),
    )
    leaves_df = LshForest(trees=1, min_depth=1, max_depth=3, capacity=2).plant(
        signatures_df
    )
    regions = [
        row[1]
        for row in leaves_df.groupBy("region")
        .agg(sort_array(collect_list("key")))
        .collect()
    ]
    assert [0, 1] in regions and [200, 201] in regions and len(regions) >= 95


def test_connected_components_across_multiple_tasks(table):
    ids = random.Random(1).sample(range(1000), 130)
    edges = list(zip(ids[:29], ids[1:30])) + [(ids[30], dst) for dst in ids[30:]] * 2
    result_df = connected_components(table("a long, b long", *edges), links_per_task=60)
    assert dict(result_df.collect()) == {
        node: root
        for node, root in find_connected_components(ids, edges).items()
        if node > root
    }
