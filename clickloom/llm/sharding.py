"""Uniform random shuffle into shards of exact sizes, using a hypergeometric communication matrix (Gustedt 2003).

Rows are first permuted within each input partition. The matrix specifies how many rows each partition sends to each
shard. It is sampled from the distribution induced by a uniform permutation of the whole table, so its rows sum to the
partition sizes and its columns to the shard sizes. After a single exchange, rows are permuted within each shard. The
whole algorithm, including random sampling, runs in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    element_at,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickloom.llm.tasks import broadcast_if_small
from clickloom.runtime import checkpoint, store, shuffle_partition_count

_BUCKETS_PER_TASK = 4
# Number of low bits that monotonically_increasing_id uses for the position within a partition.
_POSITION_BITS = 33
_LEVELS_PER_STAGE = 6


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Shard sizes differ by at most one row, with the larger shards first. Assignment is independent of row content, so
    nulls, long texts and duplicates are treated like any other row, and empty input gives empty output. Existing
    ``shard`` and ``slot`` columns are replaced. The result is deterministic for a given seed and input partitions.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ranked = _permute_partitions(df.drop("shard", "slot"), seed)
    sizes = checkpoint(ranked.groupBy("source").agg(F.count("*").alias("size")))
    num_sources = sizes.count()
    matrix = checkpoint(sample_communication_matrix(sizes, num_sources, shards, seed))
    num_buckets = -(
        -_BUCKETS_PER_TASK
        * max(num_sources, shuffle_partition_count(df.sparkSession))
        // shards
    )
    return _permute_shards(
        _assign_shards(ranked, matrix, shards), num_buckets, seed
    ).select("row.*", "shard", "slot")


def write_shards(df: DataFrame, output_dir: str, shards: int, seed: int = 0) -> None:
    """Write the output of :func:`shuffle_into_shards` to a new directory as Parquet, partitioned by ``shard``."""
    sharded = shuffle_into_shards(df, shards, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def sample_communication_matrix(
    sizes: DataFrame, num_sources: int, shards: int, seed: int
) -> DataFrame:
    """Sample the row ``counts`` that each source partition in ``sizes`` (source, size) sends to each shard.

    The sources are recursively split in half. At each split, the first half samples without replacement from the
    shard capacity allocated to both halves.
    """
    total = F.sum("size")
    quotas = transform(
        sequence(lit(shards - 1), lit(0)),
        lambda offset: _int_div(total + offset, shards),
    )
    nodes = sizes.agg(
        sort_array(collect_list(struct("source", "size"))).alias("members"),
        quotas.alias("counts"),
    )
    nodes = nodes.where(size("members") > 0)
    for level in range(1, max(num_sources - 1, 0).bit_length() + 1):
        mid = shiftright(size("members"), 1)
        left = F.slice("members", 1, mid)
        right = F.slice("members", mid + 1, size("members"))
        node_seed = xxhash64(lit(seed), lit(level), col("members")[0].source)
        left_counts = _multivariate_hypergeometric(
            col("counts"), _total(left.getField("size")), node_seed
        )
        children = array(
            struct(left.alias("members"), col("drawn").alias("counts")),
            struct(
                right.alias("members"),
                zip_with("counts", "drawn", lambda a, b: a - b).alias("counts"),
            ),
        )
        nodes = (
            nodes.withColumn("drawn", left_counts)
            .select(inline(children))
            .where(size("members") > 0)
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(1 << level, shuffle_partition_count(sizes.sparkSession))
            )
    return nodes.select(col("members")[0].source.alias("source"), "counts")


def _permute_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Tag each ``row`` with its ``source`` partition and a random ``rank`` within that partition.

    Both are materialized so that executor loss or different input splits cannot change them.
    """
    numbered = df.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("position")
    )
    permuted = numbered.sortWithinPartitions(xxhash64(lit(seed), "position"))
    rank = monotonically_increasing_id() % (1 << _POSITION_BITS)
    return store(
        permuted.select(
            "row", spark_partition_id().alias("source"), rank.alias("rank")
        ),
        "permuted",
    )


def _assign_shards(ranked: DataFrame, matrix: DataFrame, shards: int) -> DataFrame:
    """Map consecutive rank ranges to shards by binary search over the source partition's cumulative counts."""
    cumulative_counts = aggregate(
        "counts",
        array(_long_literal(0)),
        lambda acc, count: array_append(acc, element_at(acc, -1) + count),
    )
    first_ranks = broadcast_if_small(
        matrix.select("source", cumulative_counts.alias("first_ranks"))
    )
    sharded = ranked.join(first_ranks, "source").withColumn("shard", lit(0))
    for bit in reversed(range((shards - 1).bit_length())):
        candidate_shard = col("shard") + (1 << bit)
        should_advance = get("first_ranks", candidate_shard) <= col("rank")
        sharded = sharded.withColumn(
            "shard", when(should_advance, candidate_shard).otherwise(col("shard"))
        )
    return sharded.drop("first_ranks")


def _permute_shards(sharded: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Number each shard's rows in random order. Shards are split into random buckets (``lane``) for parallelism."""
    keyed = sharded.withColumn("draw", xxhash64(lit(seed), "source", "rank"))
    keyed = keyed.withColumn("lane", pmod("draw", num_buckets))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets = checkpoint(
        keyed.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("offset"))
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("shard", "lane").orderBy("draw", "source", "rank")
        )
        - 1
    )
    numbered = keyed.withColumn("slot", rank_in_bucket).join(
        broadcast_if_small(offsets), ["shard", "lane"]
    )
    return numbered.withColumn("slot", col("offset") + col("slot"))


def _multivariate_hypergeometric(
    group_sizes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``draws`` come from each group, using sequential conditional hypergeometric samples."""

    def make_state(
        counts: Column, remaining_draws: Column, population: Column
    ) -> Column:
        return struct(
            counts.alias("taken"),
            remaining_draws.alias("to_draw"),
            population.alias("left"),
        )

    def step(acc: Column, group_size: Column) -> Column:
        return _let(
            _hypergeometric(
                group_size,
                acc.left - group_size,
                acc.to_draw,
                xxhash64(seed, size(acc.taken)),
            ),
            lambda count: make_state(
                array_append(acc.taken, count),
                acc.to_draw - count,
                acc.left - group_size,
            ),
        )

    return aggregate(
        group_sizes,
        make_state(array().cast("array<long>"), draws, _total(group_sizes)),
        step,
    ).taken


def _hypergeometric(
    num_good: Column, num_bad: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, using the Gumbel-max trick.

    Counts more than ``radius`` from the mean are skipped. By Hoeffding's bound, their total probability is below 1e-21.
    """
    mean = draws * (num_good / greatest(num_good + num_bad, lit(1)))
    radius = 5 * sqrt(least(num_good, draws))
    min_count = greatest(_long_literal(0), draws - num_bad, floor(mean - radius))
    max_count = least(num_good, draws, ceil(mean + radius))

    def make_state(log_weight: Column, key: Column, count: Column) -> Column:
        return struct(
            log_weight.alias("log_weight"),
            struct(key.alias("key"), count.alias("count")).alias("best"),
        )

    def step(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2.0**52
        pmf_ratio = (
            (num_good - count)
            / (count + 1)
            * (draws - count)
            / (num_bad - draws + count + 1)
        )
        candidate = make_state(
            acc.log_weight + log(pmf_ratio), acc.log_weight - log(-log(uniform)), count
        )
        return candidate.withField("best", greatest(candidate.best, acc.best))

    initial_state = make_state(lit(0.0), lit(float("-inf")), min_count)
    return aggregate(sequence(min_count, max_count), initial_state, step).best["count"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]


def _total(counts: Column) -> Column:
    return aggregate(counts, _long_literal(0), lambda acc, count: acc + count)


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
