"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

TRAIN = "(SELECT * FROM impressions WHERE dt BETWEEN '20191004' AND '20191017')"
TRAIN_AND_TEST = """(
    SELECT if(dt <= '20191017', 'train', 'test') AS sample_set, * FROM impressions
    WHERE dt BETWEEN '20191004' AND '20191024')"""

NON_CONSTANT_FIELDS = ("amount", "order_cnt", "click_rate", "balance")
CONTINUOUS = (*NON_CONSTANT_FIELDS, "surge", "wait_time")
SPARSE = ("age_level", "gender", "day_of_week", "poi", "goods_id", "cate_id")
HISTORIES = ("hist_goods", "hist_cates", "neg_goods", "neg_cates")

CLIPPED_PROBABILITY = "least(greatest(probability, 1e-7), 1 - 1e-7)"
LOG_LOSS = f"avg(-ln(if(label = 1, {CLIPPED_PROBABILITY}, 1 - {CLIPPED_PROBABILITY})))"
THRESHOLD_BIN_200 = "len(list_filter(range(1, 199), lambda k: k / 199 < probability))"


def render_each(
    template: Callable[[str], str], names: Iterable[str], separator: str = ", "
) -> str:
    return separator.join(map(template, names))


def observed(column: str) -> str:
    return f"(CASE WHEN NOT isnan({column}::DOUBLE) AND {column} <> -999 THEN {column}::DOUBLE END)"


def filled(column: str) -> str:
    return f"coalesce({observed(column)}, -999)"


def zero_if_missing(column: str) -> str:
    return f"coalesce({observed(column)}, 0)"


def scaled(column: str) -> str:
    return f"coalesce({zero_if_missing(column)} / (SELECT nullif(stddev_samp({zero_if_missing(column)}), 0) FROM {TRAIN}), 0)"


def as_text(column: str) -> str:
    return (
        column
        if column in ("day_of_week", "poi")
        else f"coalesce({column}, -999)::VARCHAR"
    )


def text_or_zero(column: str) -> str:
    return f"coalesce(nullif({column}, ''), '0')"


def slot(key_expr: str, num_buckets: int) -> str:
    return (
        f"(('0x' || substr(md5({key_expr}), 1, 15))::BIGINT % {num_buckets})::INTEGER"
    )


def feature_cross_key(first: str, second: str) -> str:
    return f"strlen({first}) || ':' || {first} || strlen({second}) || ':' || {second}"


def zero_vector(dim: int, sql_type: str = "DOUBLE") -> str:
    return f"repeat([0::{sql_type}], {dim})"


def unpivot_sql(
    source: str,
    fields: Iterable[str],
    value_fn: Callable[[str], str],
    id_columns: str = "dt",
) -> str:
    """Build a subquery that unpivots ``fields`` into one ``(field, field_no, v)`` row per source row and field."""
    selects = [
        f"SELECT {id_columns}, '{name}' AS field, {index} AS field_no, {value_fn(name)} AS v FROM {source}"
        for index, name in enumerate(fields)
    ]
    return "(" + " UNION ALL ".join(selects) + ")"


def truncated_tokens(history: str) -> str:
    tokens = f"string_split({history}, ',')"
    return f"if(coalesce({history}, '') IN ('', '0'), [], {tokens}[greatest(len({tokens}) - 19, 1):])"


def readable(history: str) -> str:
    return f"len(list_filter({truncated_tokens(history)}, lambda t: NOT regexp_full_match(t, '[0-9]{{1,18}}'))) = 0"


def padded(history: str) -> str:
    tokens = truncated_tokens(history)
    return (
        f"(repeat([0::BIGINT], 20 - len({tokens})) || try_cast({tokens} AS BIGINT[]))"
    )


def pairwise_auc_sql(
    scores: str,
    group_by: str,
    rank_expr: str,
    tie_credit: float,
    weight_expr: str = "1",
) -> str:
    """Build a subquery that computes ROC AUC per group by joining all positive-negative pairs.

    AUC is the weighted fraction of pairs in which the positive ranks higher, with ties counted as ``tie_credit``.
    """
    ranked = f"(SELECT {group_by}, label, {rank_expr} AS r, sum({weight_expr})::DOUBLE AS w FROM {scores} GROUP BY ALL)"
    return f"""(
    SELECT {group_by}, sum(p.w * n.w * if(p.r > n.r, 1, if(p.r = n.r, {tie_credit}, 0))) / nullif(sum(p.w * n.w), 0) AS auc
    FROM {ranked} p JOIN {ranked} n USING ({group_by}) WHERE p.label = 1 AND n.label = 0 GROUP BY ALL)"""


def network(name: str, layer_count: int, source: str) -> str:
    """Build a subquery that replaces the list column ``x`` of ``source`` with a stored network's forward-pass output."""
    batch_norm = "(y - norm.moving_mean[j]) * norm.gamma[j] / sqrt(norm.moving_variance[j]::DOUBLE + 0.001) + norm.beta[j]"
    activation = "CASE activation WHEN 'relu' THEN greatest(y, 0) WHEN 'sigmoid' THEN 1 / (1 + exp(-y)) ELSE y END"
    outputs = f"""list_transform(by_output, lambda c, j: list_dot_product(c, x) + bias[j])
        .list_transform(lambda y, j: if(norm_at = 'before', {batch_norm}, y))
        .list_transform(lambda y: {activation})
        .list_transform(lambda y, j: if(norm_at = 'after', {batch_norm}, y))"""
    for layer_no in range(1, layer_count + 1):
        layer = f"""(
            SELECT *, [[kernel[i * out_width + j + 1]::DOUBLE FOR i IN range(in_width)]
                       FOR j IN range(out_width)] AS by_output
            FROM dense_layers WHERE network = '{name}' AND layer_no = {layer_no})"""
        source = f"(SELECT s.* EXCLUDE (x), {outputs} AS x FROM {source} s, {layer})"
    return source
