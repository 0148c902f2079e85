"""DuckDB reference SQL for the feature jobs."""

from __future__ import annotations

from clickloom.queries.shared_sql import (
    TRAIN_AND_TEST,
    CONTINUOUS,
    HISTORIES,
    SPARSE,
    TRAIN,
    NON_CONSTANT_FIELDS,
    as_text,
    feature_cross_key,
    render_each,
    filled,
    truncated_tokens,
    unpivot_sql,
    observed,
    padded,
    readable,
    scaled,
    slot,
    text_or_zero,
    zero_if_missing,
)

_CATEGORICAL = (*SPARSE, "passenger_id")

SAMPLE_SCAN = f"""
SELECT trace_id, dt, coalesce(label, -999) AS label, coalesce(passenger_id, -999) AS passenger_id,
       coalesce(age_level, -999) AS age_level, coalesce(gender, -999) AS gender, day_of_week, poi,
       coalesce(goods_id, -999) AS goods_id, coalesce(cate_id, -999) AS cate_id, {filled("amount")} AS amount,
       coalesce(order_cnt, -999) AS order_cnt, {filled("click_rate")} AS click_rate, {filled("balance")} AS balance
FROM {TRAIN}"""

LABEL_COUNTS = f"SELECT sample_set, coalesce(label, -999) AS label, count(*) AS row_count FROM {TRAIN_AND_TEST} GROUP BY ALL"

FEATURE_STATS = render_each(
    lambda name: f"""
SELECT '{name}' AS field, count(*) AS row_count, count(*) - count(v) AS missing_count,
       avg(coalesce(v, 0)) AS mean_value, stddev_samp(coalesce(v, 0)) AS std_value, avg(v) AS observed_mean,
       min(v) AS min_value, max(coalesce(v, -999)) AS max_value
FROM (SELECT {observed(name)} AS v FROM {TRAIN})""",
    CONTINUOUS,
    " UNION ALL ",
)


def _impute_mean_sql(name: str) -> str:
    return f"coalesce({observed(name)}, (SELECT avg({zero_if_missing(name)}) FROM {TRAIN}), 0) AS {name}"


IMPUTE_MEAN = f"SELECT sample_set, trace_id, {render_each(_impute_mean_sql, (*NON_CONSTANT_FIELDS, 'wait_time'))} FROM {TRAIN_AND_TEST}"

EQUAL_WIDTH_EDGES = f"""(
SELECT field, field_no, list_append([lo + i * ((hi - lo) / n) FOR i IN range(n)], hi) AS edges
FROM (SELECT field, field_no, min(v) AS lo, max(v) AS hi, if(lo >= 0 AND hi <= 1, 10, 50) AS n
      FROM {unpivot_sql(TRAIN, CONTINUOUS, observed)} GROUP BY field, field_no)
WHERE lo < hi)"""

EQUAL_WIDTH_SPLITS = f"""
SELECT field, (generate_subscripts(e, 1) - 1)::INTEGER AS edge_no, unnest(e) AS edge
FROM (SELECT field, [-999::DOUBLE] || edges || ['inf'::DOUBLE] AS e FROM {EQUAL_WIDTH_EDGES})"""

QUANTILE_SPLITS_EXACT = f"""
WITH sorted AS (
    SELECT field, with_missing, list(v ORDER BY v) AS vs
    FROM {unpivot_sql(TRAIN, CONTINUOUS, filled)}, (VALUES (true), (false)) choices(with_missing)
    WHERE with_missing OR v <> -999 GROUP BY ALL),
picked AS (
    SELECT field, with_missing, list_sort(list_distinct([vs[(k * len(vs) + 19) // 20] FOR k IN range(1, 20)])) AS taken,
           ['-inf'::DOUBLE] || taken || ['inf'::DOUBLE] AS e
    FROM sorted)
SELECT field, with_missing, (generate_subscripts(e, 1) - 1)::INTEGER AS edge_no, unnest(e) AS edge FROM picked"""

BUCKETIZE = """
SELECT trace_id,
       len([e FOR e IN [0, 10, 20, 50, 100] IF e <= amount])::INTEGER AS bucket_amount,
       len([e FOR e IN [0, 0.25, 0.5, 0.75] IF e <= click_rate])::INTEGER AS bucket_click_rate,
       len([e FOR e IN [0, 500, 2000] IF e <= balance])::INTEGER AS bucket_balance
FROM impressions WHERE NOT isnan(amount + click_rate + balance) AND click_rate <= 1"""

BUCKET_OCCUPANCY = f"""
SELECT field, sample_set, len([e FOR e IN edges IF e <= v])::INTEGER AS bucket_no, count(*) AS row_count,
       count(*) FILTER (label = 1) AS click_count
FROM {unpivot_sql(TRAIN_AND_TEST, CONTINUOUS, observed, "sample_set, label")} JOIN {EQUAL_WIDTH_EDGES} USING (field)
GROUP BY 1, 2, 3"""

VOCABULARY = f"""
SELECT field, v AS field_value, count(*) AS row_count FROM {unpivot_sql(TRAIN, _CATEGORICAL, as_text)}
WHERE v IS NOT NULL GROUP BY ALL"""


def dictionary(
    sparse_fields: tuple[str, ...], continuous_fields: tuple[str, ...] = ()
) -> str:
    reserved_entries_sql = ", ".join(
        f"('{name}', {field_no}, NULL, {name in sparse_fields})"
        for field_no, name in enumerate((*sparse_fields, *continuous_fields))
    )
    return f"""
SELECT row_number() OVER (ORDER BY field_no, field_value NULLS LAST) - 1 AS feature_id, * FROM (
    SELECT DISTINCT field, field_no, v AS field_value, false AS is_unknown FROM {unpivot_sql(TRAIN, sparse_fields, as_text)}
    WHERE v IS NOT NULL UNION ALL VALUES {reserved_entries_sql})"""


FEATURE_DICTIONARY = dictionary(_CATEGORICAL, CONTINUOUS)

UNKNOWN_RATES = f"""
SELECT later.field, dt, count(*) AS row_count, count(*) FILTER (field_value IS NULL) AS unknown_count,
       count(DISTINCT v) FILTER (field_value IS NULL) AS new_value_count, unknown_count / count(*) AS unknown_rate
FROM {unpivot_sql("impressions", _CATEGORICAL, as_text)} later
LEFT JOIN ({VOCABULARY}) known ON later.field = known.field AND v = field_value
WHERE dt > '20191017' GROUP BY 1, 2"""

VOCAB_TABLE_INDEX = """
SELECT trace_id, poi, coalesce((SELECT min(poi_id) FROM poi_vocabulary v WHERE v.poi = i.poi), -1) AS poi_id
FROM impressions i"""

WIDE_SLOT_COLUMNS = f"""
    (coalesce(list_position([-999, 1, 2, 3, 4, 5, 6], coalesce(age_level, -999)), 0) - 1)::INTEGER AS age_index,
    {slot(text_or_zero("day_of_week"), 7)} AS day_slot,
    {slot(feature_cross_key(text_or_zero("day_of_week"), text_or_zero("poi")), 5000)} AS cross_slot"""

WIDE_SLOTS = f"SELECT trace_id, {WIDE_SLOT_COLUMNS} FROM impressions"

HISTORY_PAD = f"""
SELECT trace_id, {render_each(lambda name: f"CASE WHEN {readable(name)} THEN {padded(name)} END AS {name}", HISTORIES)},
       {render_each(lambda name: f"len({truncated_tokens(name)})::INTEGER AS {name}_len", HISTORIES)}
FROM impressions"""

ONEHOT_FEATURES = """
SELECT trace_id, [if(g = gender, 1, 0)::FLOAT FOR g IN [-1, 1]] AS gender_onehot,
       [if(d::VARCHAR = day_of_week, 1, 0)::FLOAT FOR d IN range(1, 8)] AS day_onehot,
       CASE WHEN age_level BETWEEN 1 AND 6 THEN [if(a = age_level, 1, 0)::FLOAT FOR a IN range(1, 7)] END AS age_onehot
FROM impressions"""

PACK_DENSE_VECTORS = """
SELECT sample_id, d AS dense_features, d[1] AS order_cnt, d[2] AS age_level, d[3] AS gender,
       d[4] AS side_0, d[5] AS side_1, d[6] AS side_2, d[7] AS side_3
FROM (SELECT sample_id,
             [if(v = -999, 0, v) FOR v IN list_concat([order_cnt, age_level, gender]::DOUBLE[], continuous_value)] AS d
      FROM encoded_samples)"""

SCALE_STD = f"""
SELECT trace_id, dt, {render_each(lambda name: f"{filled(name)} AS {name}_original", CONTINUOUS)},
       {render_each(lambda name: f"{scaled(name)} AS {name}", CONTINUOUS)}
FROM impressions"""


def _last_feature_id_sql(name: str) -> str:
    return (
        f"(SELECT feature_id FROM ids WHERE field = '{name}' AND field_value IS NULL)"
    )


def sparse_id(name: str) -> str:
    """Build SQL to look up a value's id in the dictionary ``ids``, falling back to the field's out-of-vocabulary id."""
    lookup_sql = f"(SELECT feature_id FROM ids WHERE field = '{name}' AND field_value = {as_text(name)})"
    return f"coalesce({lookup_sql}, {_last_feature_id_sql(name)})"


def scaled_index_values_sql(
    source: str,
    passthrough_columns: str,
    value_type: str,
    sparse_fields: tuple[str, ...] = SPARSE,
) -> str:
    return f"""
WITH ids AS MATERIALIZED ({dictionary(sparse_fields, CONTINUOUS)})
SELECT {passthrough_columns}, [{render_each(sparse_id, sparse_fields)}, {render_each(_last_feature_id_sql, CONTINUOUS)}] AS feature_index,
       [{"1, " * len(sparse_fields)} {render_each(scaled, CONTINUOUS)}]::{value_type}[] AS feature_value,
       coalesce(label, -999) AS label
FROM {source}"""


ENCODE_INDEX_VALUE = scaled_index_values_sql(
    "impressions", "trace_id", "DOUBLE", _CATEGORICAL
)
