"""DuckDB reference SQL for the file jobs."""

from __future__ import annotations

from clickloom.queries.features_sql import (
    FEATURE_STATS,
    QUANTILE_SPLITS_EXACT,
    VOCABULARY,
)
from clickloom.queries.shared_sql import (
    TRAIN,
    NON_CONSTANT_FIELDS,
    render_each,
    filled,
    text_or_zero,
)

_NUMBER = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
_TSV_COLUMNS = ["trace_id", "label", "age_level", "day_of_week", "poi", "amount"]

TSV_READ = f"""
WITH lines AS (SELECT *, string_split(line_text, chr(9)) AS cells, file_path LIKE 'plain/%' AS plain FROM tsv_lines),
named AS (
    SELECT l.*, if(l.plain, {[*_TSV_COLUMNS, "amount_original", "weight"]}, h.cells) AS names
    FROM lines l LEFT JOIN lines h ON l.file_path = h.file_path AND h.line_no = 1 WHERE l.plain OR l.line_no > 1),
picked AS (
    SELECT file_path, line_no, {render_each(lambda name: f"cells[list_position(names, '{name}')] AS {name}", _TSV_COLUMNS)}
    FROM named WHERE len(cells) = len(names)
      AND {render_each(lambda name: f"len([n FOR n IN names IF n = '{name}']) = 1", _TSV_COLUMNS, " AND ")})
SELECT file_path, line_no, {text_or_zero("trace_id")} AS trace_id, try_cast({text_or_zero("label")} AS DOUBLE) AS label,
       {render_each(lambda name: f"{text_or_zero(name)} AS {name}", ["age_level", "day_of_week", "poi"])},
       try_cast({text_or_zero("amount")} AS DOUBLE) AS amount
FROM picked
WHERE regexp_full_match(picked.label, '({_NUMBER})?') AND regexp_full_match(picked.amount, '({_NUMBER})?')"""

TSV_WRITE = f"""
SELECT {text_or_zero("trace_id")} AS trace_id, coalesce(label, -999) AS label,
       coalesce(passenger_id, -999) AS passenger_id, {text_or_zero("poi")} AS poi, {filled("amount")} AS amount,
       {text_or_zero("hist_goods")} AS hist_goods
FROM impressions"""

_LIBSVM_TOKENS = f"""(
SELECT file_path, line_no, trim(line_text, ' ') AS line, line = '' OR line LIKE '#%' AS ignored,
       regexp_split_to_array(line, ' +') AS tokens, tokens[2:] AS pairs
FROM libsvm_lines)"""
_LIBSVM_SAMPLES = f"""(
SELECT *, regexp_full_match(tokens[1], '{_NUMBER}')
          AND len([p FOR p IN pairs IF NOT regexp_full_match(p, '[0-9]+:{_NUMBER}')]) = 0
          AND len([i FOR i IN indexes IF i BETWEEN 1 AND 10000]) = len(pairs)
          AND indexes = list_sort(list_distinct(indexes)) AS is_sample
FROM (SELECT *, [try_cast(split_part(p, ':', 1) AS BIGINT) FOR p IN pairs] AS indexes FROM {_LIBSVM_TOKENS}))"""

LIBSVM_COUNT = f"""
SELECT file_path, count(*) FILTER (is_sample) AS sample_count,
       coalesce(sum(len(pairs)) FILTER (is_sample), 0)::BIGINT AS entry_count,
       count(*) FILTER (NOT is_sample AND NOT ignored) AS rejected_count
FROM {_LIBSVM_SAMPLES} GROUP BY ALL"""

LIBSVM_READ = f"""
SELECT file_path, line_no, try_cast(tokens[1] AS DOUBLE) AS label, indexes,
       [try_cast(split_part(p, ':', 2) AS DOUBLE) FOR p IN pairs] AS "values"
FROM {_LIBSVM_SAMPLES} WHERE is_sample"""

TFRECORD_EXPORT = """
SELECT trace_id, label, passenger_id, gender::BIGINT AS gender, goods_id, poi, amount::FLOAT AS amount,
       balance::FLOAT AS balance, hist_goods
FROM impressions"""

VOCABULARY_EXPORT = f"""
SELECT row_number() OVER (ORDER BY poi) - 1 AS poi_id, poi FROM (SELECT DISTINCT poi FROM {TRAIN} WHERE poi <> '')"""

STATE_ROUNDTRIP = f"""
WITH stats AS (SELECT * FROM ({FEATURE_STATS}) WHERE field IN {NON_CONSTANT_FIELDS})
SELECT 'mean' AS artifact, field, 0::BIGINT AS entry_no, NULL::VARCHAR AS text_value, mean_value AS number_value
FROM stats
UNION ALL SELECT 'std', field, 0, NULL, std_value FROM stats
UNION ALL SELECT 'edge', field, edge_no - 1, NULL, edge FROM ({QUANTILE_SPLITS_EXACT})
          WHERE with_missing AND isfinite(edge) AND field IN {NON_CONSTANT_FIELDS}
UNION ALL SELECT 'vocabulary', field, row_number() OVER (PARTITION BY field ORDER BY field_value) - 1, field_value, NULL
          FROM ({VOCABULARY}) WHERE field IN ('day_of_week', 'poi')
UNION ALL SELECT 'field_order', unnest({["day_of_week", "poi", *NON_CONSTANT_FIELDS]}), unnest(range(6)), NULL, NULL"""

MODEL_ROUNDTRIP = """
WITH layers AS (SELECT *, unnest(norm) FROM dense_layers WHERE regexp_matches(network, '^(gate|wdin)_'))
SELECT tensor, slot_no::BIGINT AS row_id, embedding AS weights FROM slot_vectors
WHERE tensor IN ('order_cnt', 'age_level', 'gender', 'age_gender')
UNION ALL SELECT 'goods_vectors.hist_vector', goods_id, hist_vector FROM goods_vectors
UNION ALL SELECT 'goods_vectors.neg_vector', goods_id, neg_vector FROM goods_vectors
UNION ALL SELECT 'cate_vectors.hist_vector', cate_id, hist_vector FROM cate_vectors
UNION ALL SELECT 'cate_vectors.neg_vector', cate_id, neg_vector FROM cate_vectors
UNION ALL SELECT network || '.' || part, layer_no, numbers
          FROM (UNPIVOT layers ON kernel, bias, gamma, beta, moving_mean, moving_variance INTO NAME part VALUE numbers)
          WHERE part IN ('kernel', 'bias') OR norm_at <> 'none'"""
