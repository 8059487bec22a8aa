"""Skew-aware joins and window operations.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, and it never
splits a window. Hot keys are therefore detected by sampling and processed separately. The sample only affects
how rows are distributed across tasks, never the results.

The same sample provides a row count estimate. AQE coalesces partitions by compressed size and never adds any,
so millions of narrow rows could end up in one task. Large shuffles are therefore sized by row count.

Where a function accepts `census`, that DataFrame is sampled instead of `rows`. Pass the source table of the
key columns when `rows` is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.sources.scratch import materialize
from duebook.sources.sizes import has_small_input, is_broadcastable

# A key is hot if it would fill half a shuffle partition on its own and has at least about this many rows.
HOT_KEY_ROWS_SETTING = "spark.duebook.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the hot key threshold. This determines the sampling fraction.
SAMPLED_PER_HOT_KEY = 100

# Only the most frequent keys are treated as hot. Any other key has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1000

# Target number of rows per sort or aggregation task after a large shuffle.
TASK_ROWS_SETTING = "spark.duebook.taskRows"
TASK_ROWS = 250_000

Keys = str | Sequence[str]

_sampled: WeakKeyDictionary[DataFrame, dict[tuple, list[int]]] = WeakKeyDictionary()
_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(rows: DataFrame, count: int) -> int | None:
    """Return a partition count that keeps tasks small for `count` rows, or None if Spark's default is sufficient."""
    spark = rows.sparkSession
    configured = get_shuffle_partitions(rows)
    required = ceil(count / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))))
    # AQE coalesces down to about one partition per core.
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_row_count(rows: DataFrame, keys: Keys, count: int) -> DataFrame:
    """Repartition by key before an aggregation, window or join if `count` rows need more partitions.

    In a join, Spark partitions the other side to match.
    """
    num_partitions = estimate_partition_count(rows, count)
    return rows.repartition(num_partitions, *key_list(keys)) if num_partitions else rows


def prepare_shuffle_hash_join(rows: DataFrame, keys: Keys, count: int) -> DataFrame:
    """Prepare rows with unique keys as the build side of a shuffle hash join, so neither side is sorted.

    The hash table cannot spill, so `count` must be an upper bound unless there are few rows.
    Small inputs are returned unchanged for Spark to plan.
    """
    return (
        rows
        if has_small_input(rows)
        else repartition_by_row_count(rows, keys, count).hint("shuffle_hash")
    )


def aggregate_with_skew_handling(
    rows: DataFrame,
    keys: Keys,
    group: Callable[[DataFrame], DataFrame],
    *,
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply an aggregation whose groups never span keys, scaling the partition count with the row count.

    Hot keys are aggregated separately so they still benefit from partial aggregation before the shuffle.
    """
    census = rows if census is None else census
    hot_hashes = find_hot_keys(census, keys)
    row_count = estimate_row_count(census, keys)
    if not hot_hashes or not estimate_partition_count(rows, row_count):
        return group(repartition_by_row_count(rows, keys, row_count))
    is_hot = _is_hot_key(rows, keys, hot_hashes)
    return group(
        repartition_by_row_count(rows.filter(~is_hot), keys, row_count)
    ).unionByName(group(rows.filter(is_hot)))


def estimate_row_count(census: DataFrame, keys: Keys) -> int:
    """Estimate a table's row count from the sample used to detect hot `keys`. Return 0 for a small table."""
    if census not in _row_count_cache:
        find_hot_keys(census, keys)
    return _row_count_cache.get(census, 0)


def find_hot_keys(
    census: DataFrame, keys: Keys, via: DataFrame | None = None
) -> list[int]:
    """Return the hashes of a table's hot keys, including the null key if it is hot. Results are cached.

    If the table lacks the key columns, `via` is the lookup table that supplies them. Only the sample is
    joined to it, on their common columns.
    """
    return find_hot_keys_batch(census, keys, via=via)[0]


def find_hot_keys_batch(
    census: DataFrame, *keys: Keys, via: DataFrame | None = None
) -> list[list[int]]:
    """Run `find_hot_keys` for several keys in one scan. Call before steps that would each sample the same table."""
    cache = _sampled.setdefault(census, {})
    source_cols = set(census.columns)
    cache_keys = [
        (tuple(key_cols), None if source_cols.issuperset(key_cols) else via)
        for key_cols in map(key_list, keys)
    ]
    if cache_misses := [
        cache_key for cache_key in cache_keys if cache_key not in cache
    ]:
        cache.update(
            zip(
                cache_misses,
                _sample_hot_keys(
                    census, [key_cols for key_cols, _ in cache_misses], via
                ),
                strict=True,
            )
        )
    return [cache[cache_key] for cache_key in cache_keys]


def cache_key_counts(
    census: DataFrame, columns: Sequence[str], key_counts_df: DataFrame, count: int
) -> None:
    """Cache a table's hot keys and row `count` from precomputed key counts, so later steps can skip sampling.

    Each row of `key_counts_df` holds an index into `columns`, a value of that column's type, and its row count.
    """
    if has_small_input(census):
        return
    min_hot_rows = int(
        census.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS))
    )
    threshold = max(
        min_hot_rows,
        ceil(
            count
            / (
                estimate_partition_count(census, count)
                or get_shuffle_partitions(census)
            )
            / 2
        ),
    )
    frequent_df = (
        key_counts_df.toDF("index", "key", "count")
        .filter(F.col("count") >= threshold)
        .withColumn("key", F.xxhash64("key"))
    )
    top_keys = (
        frequent_df.orderBy(F.desc("count"), "key")
        .limit(len(columns) * MAX_HOT_KEYS)
        .collect()
    )
    _row_count_cache[census], cache = count, _sampled.setdefault(census, {})
    for column_index, name in enumerate(columns):
        cache[(name,), None] = [
            key_hash for index, key_hash, _ in top_keys if index == column_index
        ][:MAX_HOT_KEYS]


def split_by_hot_keys(
    rows: DataFrame,
    keys: Keys,
    census: DataFrame | None = None,
    via: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular keys, which each fit in one task, and hot keys (None if there are none).

    The hot key rows are materialized because processing them takes several passes.
    """
    hot_hashes = find_hot_keys(rows if census is None else census, keys, via)
    if not hot_hashes:
        return rows, None
    is_hot = _is_hot_key(rows, keys, hot_hashes)
    return rows.filter(~is_hot), materialize(rows.filter(is_hot), "hot-rows")


def repartition_unless_skewed(
    rows: DataFrame, keys: Keys, census: DataFrame | None = None
) -> DataFrame:
    """Repartition by key once so that downstream aggregations, windows and joins on that key avoid another shuffle.

    If any key is hot, the input is returned unchanged and each later step does its own pre-aggregation and shuffle.
    """
    census = rows if census is None else census
    if find_hot_keys(census, keys):
        return rows
    num_partitions = estimate_partition_count(rows, estimate_row_count(census, keys))
    return (
        rows.repartition(num_partitions, *key_list(keys))
        if num_partitions
        else rows.repartition(*key_list(keys))
    )


def with_salt(
    rows: DataFrame, keys: Keys, hot_hashes: Sequence[int], num_salts: int
) -> DataFrame:
    """Add a `_salt` column that distributes hot key rows across `num_salts` buckets and is 0 for all other rows.

    The salt is derived from the source partition ID. Unlike a row hash, it can separate duplicate rows,
    and unlike a random number, it is stable across task retries.
    """
    return rows.withColumn(
        "_salt",
        F.when(
            _is_hot_key(rows, keys, hot_hashes), F.spark_partition_id() % num_salts
        ).otherwise(0),
    )


def with_key_aggregates(
    rows: DataFrame,
    keys: Keys,
    aggregates: Mapping[str, Column],
    *,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add per-key aggregates to every row, using null-safe key equality.

    Regular keys use one shuffle and a window. Hot key rows are not shuffled: they are pre-aggregated,
    and the result, one row for each of at most `MAX_HOT_KEYS` keys, is broadcast and joined back.
    """
    keys = key_list(keys)
    regular_df, hot_df = split_by_hot_keys(rows, keys, census)
    windowed_df = regular_df.withColumns(
        {name: expr.over(Window.partitionBy(keys)) for name, expr in aggregates.items()}
    )
    if hot_df is None:
        return windowed_df
    keyed_df = hot_df.withColumn("_key", F.struct(*keys))
    agg_df = keyed_df.groupBy("_key").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return windowed_df.unionByName(
        keyed_df.join(F.broadcast(agg_df), "_key").drop("_key")
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    census: DataFrame | None = None,
    own_keys: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has one row per key.

    The lookup table is broadcast if it is small enough. Otherwise the join shuffles, with hot keys salted.
    Set `own_keys` if every lookup key occurs in `census`. Each lookup partition is then small enough
    for a shuffle hash join, which avoids sorting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return unmatched lookup rows")
    if is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), key_list(on), how)
    census = rows if census is None else census
    hot_hashes = find_hot_keys(census, on)
    row_count = estimate_row_count(census, on)
    lookup_df = (
        lookup_df.hint("shuffle_hash")
        if own_keys and not has_small_input(lookup_df)
        else lookup_df
    )
    return _salted_join(rows, lookup_df, key_list(on), how, hot_hashes, row_count)


def large_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join wide rows to a lookup table that grows with the input.

    Unlike `lookup_join`, this always uses a shuffle hash join, with no broadcast or sort.
    """
    hot_hashes = find_hot_keys(rows if census is None else census, on)
    return _salted_join(
        rows, lookup_df.hint("shuffle_hash"), key_list(on), how, hot_hashes
    )


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    hot_hashes: Sequence[int],
    count: int = 0,
) -> DataFrame:
    """Join with hot keys salted across partitions, replicating their lookup rows for each salt value."""
    if not hot_hashes:
        return rows.join(repartition_by_row_count(lookup_df, keys, count), keys, how)
    num_salts = estimate_partition_count(rows, count) or get_shuffle_partitions(rows)
    is_hot = _is_hot_key(rows, keys, hot_hashes)
    salted_keys = [*keys, "_salt"]
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    replicated_df = repartition_by_row_count(replicated_df, salted_keys, count)
    return (
        with_salt(rows, keys, hot_hashes, num_salts)
        .join(replicated_df, salted_keys, how)
        .drop("_salt")
    )


def _sample_hot_keys(
    census: DataFrame, keys: Sequence[Sequence[str]], via: DataFrame | None
) -> list[list[int]]:
    if has_small_input(census):
        return [[] for _ in keys]
    min_hot_rows = int(
        census.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS))
    )
    fraction = min(SAMPLED_PER_HOT_KEY / min_hot_rows, 1.0)
    source_cols = set(census.columns)
    join_keys = (
        [] if via is None else [name for name in via.columns if name in source_cols]
    )
    sample_df = census.select(sorted(source_cols & set(join_keys).union(*keys))).sample(
        fraction, seed=0
    )
    if via is not None:
        sample_df = sample_df.join(
            via.withColumn("_found", F.lit(True)), join_keys, "left"
        )

    def hash_key(key_cols: Sequence[str]) -> Column:
        return (
            F.xxhash64(*key_cols)
            if source_cols.issuperset(key_cols)
            else F.when(F.col("_found"), F.xxhash64(*key_cols))
        )

    # Append a constant key whose count gives the total sample size.
    hashes_df = sample_df.select(
        F.posexplode(F.array(*map(hash_key, keys), F.lit(0))).alias("index", "key")
    ).dropna()
    frequent_df = (
        hashes_df.groupBy("index", "key")
        .count()
        .filter(F.col("count") >= min_hot_rows * fraction)
    )
    top_keys = (
        frequent_df.orderBy(F.desc("count"), "key")
        .limit(len(keys) * MAX_HOT_KEYS + 1)
        .collect()
    )
    sample_size = max((frequency for *_, frequency in top_keys), default=0)
    _row_count_cache[census] = row_count = round(sample_size / fraction)
    threshold = (
        sample_size
        / (
            estimate_partition_count(census, row_count)
            or get_shuffle_partitions(census)
        )
        / 2
    )
    hot_hashes_per_key = [
        [
            key_hash
            for index, key_hash, frequency in top_keys
            if index == key_index and frequency >= threshold
        ]
        for key_index in range(len(keys))
    ]
    return [hashes[:MAX_HOT_KEYS] for hashes in hot_hashes_per_key]


def _is_hot_key(rows: DataFrame, keys: Keys, hot_hashes: Sequence[int]) -> Column:
    # Equal numbers of different types hash differently, so cast both sides of a join to the key types of `rows`.
    return F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in key_list(keys))
    ).isin(list(hot_hashes))
