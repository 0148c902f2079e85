"""Evaluation metrics for DataFrames with ``label`` and ``probability`` columns, grouped by the ``by`` columns.

Threshold metrics first reduce each group to a fixed-size histogram with a map-side aggregation, so their windows
process at most one row per threshold regardless of group size. Ratios with a zero denominator are null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, struct

from clickloom.functions.quoting import double_literal, identifier
from clickloom.operators.lookup import LookupTable, lookup_join
from clickloom.operators.ordering import RANGE_COLUMN, assign_range_partitions
from clickloom.runtime import checkpoint

# Probabilities are clipped to [EPSILON, 1 - EPSILON] before taking a logarithm.
EPSILON = 1e-7
# Cap on the logit gap between a positive and the top negative in the ranking loss.
MAX_SHORTFALL = 100.0

_CLIPPED = f"least(greatest(probability, {EPSILON}D), 1 - {EPSILON}D)"
_LOGIT = f"ln({_CLIPPED} / (1 - {_CLIPPED}))"
_LOG_LOSS = f"-ln(if(label = 1, {_CLIPPED}, 1 - {_CLIPPED}))"
_SQUARED_ERROR = "(label - probability) * (label - probability)"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a probability in [0, 1]. All metrics ignore other rows."""
    return scores.where("label IN (0, 1) AND probability >= 0 AND probability <= 1")


def threshold_rates(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute true and false positive rates, predicting positive when ``probability >= threshold``."""
    predicted_positive = f"double(probability >= {double_literal(threshold)})"
    return _aggregate(
        filter_valid_scores(scores),
        by,
        **_class_total_exprs(),
        true_positive_rate=f"avg({predicted_positive}) FILTER (WHERE label = 1)",
        false_positive_rate=f"avg({predicted_positive}) FILTER (WHERE label = 0)",
    )


def roc_curve(
    scores: DataFrame, by: Sequence[str] = (), thresholds: int = 1000
) -> DataFrame:
    """Compute true and false positive rates at ``thresholds`` evenly spaced thresholds from 0 to 1."""
    over_group = _over_clause(by)
    over_asc = _over_clause(by, "bin")
    over_desc = _over_clause(by, "bin DESC")
    # Each non-empty bin also covers the empty bins below it. The highest one covers those above it as well.
    start = f"lag(bin, 1, -1) {over_asc} + 1"
    end = f"if(lead(bin) {over_asc} IS NULL, {thresholds - 1}, bin)"
    spans = _build_histogram(scores, by, _floor_threshold_index(thresholds)).select(
        *by,
        "bin",
        F.expr(f"sequence({start}, {end}) AS span"),
        F.expr(
            f"try_divide(sum(positives) {over_desc}, sum(positives) {over_group}) AS positives_from_bin"
        ),
        F.expr(
            f"try_divide(sum(negatives) {over_desc}, sum(negatives) {over_group}) AS negatives_from_bin"
        ),
    )
    return spans.withColumn("threshold_no", explode("span")).select(
        *by,
        "threshold_no",
        F.expr(f"threshold_no / {thresholds - 1}D AS threshold"),
        F.expr("positives_from_bin * int(threshold_no <= bin) AS true_positive_rate"),
        F.expr("negatives_from_bin * int(threshold_no <= bin) AS false_positive_rate"),
    )


def auc_grid(
    scores: DataFrame, by: Sequence[str] = (), thresholds: int = 1000
) -> DataFrame:
    """Compute ROC AUC with the rectangle rule: a positive-negative pair in the same bin counts as 0."""
    histogram = _build_histogram(scores, by, _floor_threshold_index(thresholds))
    return _normalize_to_auc(_count_concordant_pairs(histogram, by, wins_within="0"))


def auc_roc(
    scores: DataFrame, by: Sequence[str] = (), thresholds: int = 200
) -> DataFrame:
    """Compute ROC AUC with the trapezoidal rule: a positive-negative pair in the same bin counts as 0.5."""
    return _normalize_to_auc(
        _count_concordant_pairs(
            _build_histogram(scores, by, _count_inner_thresholds_below(thresholds)), by
        )
    )


def auc_weighted(
    scores: DataFrame,
    by: Sequence[str] = (),
    weight: str = "weight",
    thresholds: int = 200,
) -> DataFrame:
    """Compute :func:`auc_roc` with sample weights. Rows with a null, NaN or negative weight are ignored."""
    weight_expr = f"double({identifier(weight)})"
    valid_df = scores.where(f"{weight_expr} >= 0 AND NOT isnan({weight_expr})")
    auc_df = _normalize_to_auc(
        _count_concordant_pairs(
            _build_histogram(
                valid_df, by, _count_inner_thresholds_below(thresholds), weight_expr
            ),
            by,
        )
    )
    return auc_df.withColumnsRenamed(
        {"positives": "positive_weight", "negatives": "negative_weight"}
    )


def auc_exact(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC area without thresholds.

    Ties are merged first, and the distinct scores are cut into ordered ranges. Pairs within a range are counted by
    that range's task. Pairs across ranges need only each range's class sizes, so no group ever meets in one task.
    """
    distinct_scores = assign_range_partitions(
        _build_histogram(scores, by, "probability"), [*by, "bin"]
    )
    partition_totals = _count_concordant_pairs(
        distinct_scores, [*by, RANGE_COLUMN]
    ).withColumnRenamed(RANGE_COLUMN, "bin")
    return _normalize_to_auc(
        _count_concordant_pairs(partition_totals, by, wins_within="wins")
    )


def mean_losses(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean log loss and mean squared error."""
    loss_exprs = {"log_loss": f"avg({_LOG_LOSS})", "mse": f"avg({_SQUARED_ERROR})"}
    return _aggregate(
        filter_valid_scores(scores), by, row_count="count(*)", **loss_exprs
    )


def ranking_log_loss(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute log loss scaled by a penalty on how far positives' logits fall below the group's top negative."""
    # A struct makes the join key null-safe, and the literal keeps it valid when there are no group columns.
    keyed_df = filter_valid_scores(scores).select(
        *by, "label", "probability", struct(lit(0), *by).alias("_group")
    )
    top_negatives = checkpoint(
        _aggregate(
            keyed_df.where("label = 0"), ["_group"], top_negative=f"max({_LOGIT})"
        )
    )
    logit_gap = f"if(label = 1, least(greatest(top_negative - {_LOGIT}, 0), {MAX_SHORTFALL}D), 0)"
    losses = _aggregate(
        lookup_join(keyed_df, LookupTable(top_negatives, ["_group"])),
        by,
        log_loss=f"avg({_LOG_LOSS})",
        rank_penalty=f"try_divide(sum(pow({logit_gap}, 2)), count_if(label = 1) + count(*))",
    )
    return losses.selectExpr("*", "log_loss * (1 + rank_penalty) AS ranking_loss")


def aggregate_score_bins(
    scores: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.5,
    thresholds: int = 200,
) -> DataFrame:
    """Compute counts and sums per group and threshold bin. This is a plain aggregation, so it supports streaming."""
    predicted_positive = f"probability > {double_literal(threshold)}"
    return _build_histogram(
        scores,
        by,
        _count_inner_thresholds_below(thresholds),
        true_positives=f"count_if({predicted_positive} AND label = 1)",
        false_positives=f"count_if({predicted_positive} AND label = 0)",
        probability_sum="sum(probability)",
        log_loss_sum=f"sum({_LOG_LOSS})",
        squared_error_sum=f"sum({_SQUARED_ERROR})",
    )


def summarize_metrics(score_bins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all summary metrics per group from the output of :func:`aggregate_score_bins`."""
    over_desc = _over_clause(by, "bin DESC")
    count_expr = "sum(positives + negatives)"
    cumulative_df = score_bins.selectExpr(
        "*",
        f"sum(positives) {over_desc} AS positives_from_bin",
        f"{count_expr} {over_desc} AS rows_from_bin",
    )
    totals = _aggregate(
        cumulative_df,
        by,
        row_count=f"coalesce({count_expr}, 0)",
        positives="coalesce(sum(positives), 0)",
        negatives="coalesce(sum(negatives), 0)",
        log_loss=f"sum(log_loss_sum) / {count_expr}",
        mse=f"sum(squared_error_sum) / {count_expr}",
        accuracy=f"sum(true_positives + negatives - false_positives) / {count_expr}",
        baseline_accuracy=f"greatest(sum(positives), sum(negatives)) / {count_expr}",
        precision_rate="try_divide(sum(true_positives), sum(true_positives + false_positives))",
        recall_rate="try_divide(sum(true_positives), sum(positives))",
        wins="sum(negatives * (positives_from_bin - positives / 2))",
        auc_pr="try_divide(sum(positives * (positives_from_bin / rows_from_bin)), sum(positives))",
        label_mean=f"sum(positives) / {count_expr}",
        prediction_mean=f"sum(probability_sum) / {count_expr}",
    )
    return _normalize_to_auc(totals, "auc_roc")


def binary_report(
    scores: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.5,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build the full evaluation report in one scan. ``extra`` adds named aggregates at the cost of a second scan."""
    report = summarize_metrics(aggregate_score_bins(scores, by, threshold), by)
    if not extra:
        return report
    extra_df = (
        filter_valid_scores(scores)
        .groupBy(*by)
        .agg(*[column.alias(name) for name, column in extra.items()])
    )
    metric_cols = [name for name in [*report.columns, *extra] if name not in by]
    combined_df = report.unionByName(extra_df, allowMissingColumns=True)
    return combined_df.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in metric_cols]
    )


def best_epoch(
    results: DataFrame,
    run_cols: Sequence[str],
    metric: str,
    patience: int,
    maximize: bool = True,
) -> DataFrame:
    """Find each run's best epoch by simulating early stopping.

    Expects one ``metric`` value per run and ``epoch_no``; epochs with a null value are skipped. An epoch improves if
    it is strictly better than all earlier ones. A run stops after ``patience`` consecutive epochs without improvement.
    """
    metric_col = identifier(metric)
    objective = metric_col if maximize else f"-{metric_col}"
    over_running = _over_clause(run_cols, "epoch_no")
    over_preceding = _over_clause(run_cols, f"epoch_no {_PRECEDING_ROWS_FRAME}")
    improves = f"coalesce({objective} > max({objective}) {over_preceding}, true)"
    completed_epochs = (
        results.where(f"{metric_col} IS NOT NULL")
        .selectExpr(
            "*", f"row_number() {over_running} AS place", f"{improves} AS improves"
        )
        .selectExpr(
            "*",
            f"place - max(if(improves, place, NULL)) {over_running} >= {int(patience)} AS stops",
        )
        .selectExpr(
            "*", f"coalesce(bool_or(stops) {over_preceding}, false) AS has_stopped"
        )
        .where("NOT has_stopped")
    )
    best_df = _aggregate(
        completed_epochs,
        run_cols,
        best_epoch="max(epoch_no) FILTER (WHERE improves)",
        best_value=f"max_by({metric_col}, epoch_no) FILTER (WHERE improves)",
        last_epoch="max(epoch_no)",
        stopped_early="bool_or(stops)",
    )
    return best_df.withColumnRenamed("best_value", f"best_{metric}")


def _floor_threshold_index(thresholds: int) -> str:
    """Return SQL for the largest k with ``k / (thresholds - 1) <= probability``."""
    nearest_index, threshold = _nearest_threshold(thresholds)
    return f"{nearest_index} - int({threshold} > probability)"


def _count_inner_thresholds_below(thresholds: int) -> str:
    """Return SQL counting the thresholds ``k / (thresholds - 1)`` in (0, 1) strictly below the probability."""
    nearest_index, threshold = _nearest_threshold(thresholds)
    return f"greatest({nearest_index} - int({threshold} >= probability), 0)"


def _nearest_threshold(thresholds: int) -> tuple[str, str]:
    # Floating-point multiplication can round across a threshold, so callers compare against the threshold itself.
    nearest_index = f"int(rint(probability * {thresholds - 1}D))"
    return nearest_index, f"{nearest_index} / {thresholds - 1}D"


def _class_total_exprs(weight_expr: str = "1") -> dict[str, str]:
    return {
        "positives": f"sum(if(label = 1, {weight_expr}, 0))",
        "negatives": f"sum(if(label = 0, {weight_expr}, 0))",
    }


def _build_histogram(
    scores: DataFrame,
    by: Sequence[str],
    bin_expr: str,
    weight_expr: str = "1",
    **extra_aggs: str,
) -> DataFrame:
    return _aggregate(
        filter_valid_scores(scores),
        [*by, F.expr(f"{bin_expr} AS bin")],
        **_class_total_exprs(weight_expr),
        **extra_aggs,
    )


def _count_concordant_pairs(
    histogram: DataFrame,
    by: Sequence[str],
    wins_within: str = "positives * (negatives / 2)",
) -> DataFrame:
    """Compute class totals and the concordant pair count, ``wins``, per group.

    ``wins`` counts pairs whose positive is in a higher bin than the negative, plus ``wins_within`` for each bin.
    Pairs are counted as doubles to avoid bigint overflow.
    """
    over_lower_bins = _over_clause(by, f"bin {_PRECEDING_ROWS_FRAME}")
    cumulative_df = histogram.selectExpr(
        "*", f"coalesce(sum(negatives) {over_lower_bins}, 0D) AS negatives_below"
    )
    concordant_pairs = f"sum(positives * negatives_below + {wins_within})"
    return _aggregate(
        cumulative_df,
        by,
        positives="sum(positives)",
        negatives="sum(negatives)",
        wins=concordant_pairs,
    )


def _normalize_to_auc(totals: DataFrame, output_col: str = "auc") -> DataFrame:
    auc = F.expr("try_divide(wins, double(positives) * negatives)")
    return totals.withColumn("wins", auc).withColumnRenamed("wins", output_col)


def _aggregate(
    rows: DataFrame, by: Sequence[str | Column], **expressions: str
) -> DataFrame:
    return rows.groupBy(*by).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in expressions.items()]
    )


def _over_clause(by: Sequence[str], order_by: str | None = None) -> str:
    partition = f"PARTITION BY {', '.join(map(identifier, by))}" if by else ""
    return (
        f"OVER ({partition} ORDER BY {order_by})" if order_by else f"OVER ({partition})"
    )
