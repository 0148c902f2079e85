from __future__ import annotations

import numpy as np
import pyarrow as pa

from clickloom.llm import substring_dedup
from clickloom.llm.repeat_filter import RepeatBloomFilter
from clickloom.operators.lookup import BROADCAST_SETTING
from tests.helpers import get_executed_plan
from tests.llm.corpora import generate_words, text


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-5000, 5000, numPartitions=2).union(
        spark.range(-5000, 5000, 5, numPartitions=1)
    )
    docs_df = ids_df.selectExpr("string(id) AS text")
    bloom_filter = RepeatBloomFilter.fit(
        docs_df, lambda texts: np.array(texts.cast(pa.int64()))
    )
    hashes = np.arange(-5000, 5000)
    assert bloom_filter.may_repeat(hashes[hashes % 5 == 0]).all()
    assert bloom_filter.may_repeat(hashes[hashes % 5 > 0]).mean() < 0.01


def test_avoids_shuffle_when_many_documents_share_a_passage(table, setting):
    setting(BROADCAST_SETTING, 10_000)
    content = text(generate_words("shared", 20))
    docs_df = table(
        "doc_order long, variant long, text string",
        *((i, 0, content) for i in range(1000)),
    )
    candidates_df = substring_dedup._find_candidate_passages(docs_df, 20)
    assert "Exchange" not in get_executed_plan(candidates_df)
    assert sorted(row.doc_order for row in candidates_df.collect()) == list(range(1000))
