"""Handle data skew: detect hot groups and join keys too large for one task, and distribute them."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    inline_outer,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from shelfpulse.columns import WEIGHT_COL
from shelfpulse.functions.aggregates import row_count
from shelfpulse.limits import (
    get_max_group_rows,
    get_shuffle_partitions,
    estimate_task_count,
)
from shelfpulse.operators.rows import (
    deduplicate_with_counts,
    repeat_rows,
    union_all,
    drop_nulls,
)
from shelfpulse.workspace import broadcast_within_limit, materialize

# Up to this many matches per row, a join's input size is a good estimate of its output size.
FEW_MATCHES_THRESHOLD = 16

# Salt buckets (tiles) are hash-partitioned, so many are needed per task to balance the load.
TILES_PER_TASK = 32


class SkewSplit(NamedTuple):
    """Rows split into groups that fit in one task and hot groups (``None`` if there are none)."""

    ordinary: DataFrame
    hot: DataFrame | None


class SkewSubset(NamedTuple):
    """Either the non-skewed groups, each in one partition, or the hot groups, which span several."""

    keys: Sequence[str]
    n_tasks: int | None
    hot_groups: DataFrame | None
    is_hot: bool

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the groups in this subset."""
        if self.hot_groups is None:
            return df
        join_condition = [col(key).eqNullSafe(col("_group")[key]) for key in self.keys]
        return df.join(
            self.hot_groups, join_condition, "left_semi" if self.is_hot else "left_anti"
        )

    def deal(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Repartition by the group keys, or finer ``keys``, into ``n_tasks`` partitions if set."""
        keys = keys or self.keys
        return (
            df.repartition(self.n_tasks, *keys)
            if self.n_tasks
            else df.repartition(*keys)
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter to this subset, repartitioning non-skewed groups to avoid later per-group shuffles."""
        return self.restrict(df) if self.is_hot else self.deal(self.restrict(df))

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        how: Literal["inner", "left"] = "left",
    ) -> DataFrame:
        """Join two DataFrames derived from :meth:`rows_of`, on keys that include the group keys.

        Spark would reshuffle both sides by the full join key. To avoid that, the right side of each
        non-skewed group is aggregated into one lookup map, nested by the remaining join keys.
        """
        if self.is_hot:
            return left.join(right, list(keys), how)
        extra_keys = [key for key in keys if key not in self.keys]
        matches = collect_list(
            struct(lit(True).alias("_hit"), *right.drop(*keys).columns)
        )
        lookup = drop_nulls(right, *keys).groupBy(*keys).agg(matches.alias("_found"))
        for depth, key in reversed(list(enumerate(extra_keys))):
            matches_by_key = map_from_entries(collect_list(struct(key, "_found")))
            lookup = lookup.groupBy(*self.keys, *extra_keys[:depth]).agg(
                matches_by_key.alias("_found")
            )
        inline_fn = inline_outer if how == "left" else inline
        return (
            left.join(lookup.hint("shuffle_hash"), list(self.keys), how)
            .withColumn(
                "_found", reduce(try_element_at, map(col, extra_keys), col("_found"))
            )
            .select(*keys, *left.drop(*keys).columns, inline_fn("_found"))
            .drop("_hit")
        )


def _count_group_sizes(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows per group, reading only keys and weight and shuffling only partial counts."""
    return drop_nulls(df, *keys).groupBy(*keys).agg(row_count(weight).alias("_size"))


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the maximum number of rows per key."""
    return _count_group_sizes(df, keys).agg(zeroifnull(F.max("_size"))).first()[0]


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> SkewSplit:
    """Split rows into non-skewed and hot groups so each can use a different strategy."""
    keyed_df, keys = drop_nulls(df, *keys), list(keys)
    exceeds_limit = col("_size") > get_max_group_rows(df.sparkSession)
    hot_keys = materialize(
        _count_group_sizes(df, keys, weight).filter(exceeds_limit).select(*keys)
    )
    n_hot = hot_keys.count()
    if n_hot == 0:
        return SkewSplit(keyed_df, None)
    hot_keys = broadcast_within_limit(hot_keys, n_hot)
    return SkewSplit(
        keyed_df.join(hot_keys, keys, "left_anti"),
        keyed_df.join(hot_keys, keys, "left_semi"),
    )


def split_by_skew(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> list[SkewSubset]:
    """Return the non-skewed subset, then the hot subset if any. Null is treated as a regular key."""
    spark = df.sparkSession
    group_sizes = df.groupBy(*keys).agg(row_count(weight).alias("_size"))
    # Non-skewed groups are aggregated into one row, so the same scan also gives the total row count.
    hot_key = when(col("_size") > get_max_group_rows(spark), struct(*keys)).alias(
        "_group"
    )
    totals = materialize(
        group_sizes.groupBy(hot_key).agg(F.sum("_size").alias("_size"))
    )
    n_hot, n_rows = totals.agg(count("_group"), row_count("_size")).first()
    n_tasks = estimate_task_count(spark, n_rows)
    if n_hot == 0:
        return [SkewSubset(keys, n_tasks, None, False)]
    hot_groups = broadcast_within_limit(
        drop_nulls(totals, "_group").select("_group"), n_hot
    )
    return [SkewSubset(keys, n_tasks, hot_groups, is_hot) for is_hot in (False, True)]


def split_tables_by_skew(keys: Sequence[str], *tables: DataFrame) -> list[SkewSubset]:
    """Apply :func:`split_by_skew` to the combined row counts of tables that will be co-partitioned."""
    return split_by_skew(union_all(df.select(*keys) for df in tables), keys)


def transform_within_groups(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply aggregations and windows whose keys all include ``keys``, with a single shuffle.

    Hot groups, detected by scanning only the keys, instead shuffle as each step requires, which
    allows partial aggregation before the shuffle. Null is treated as a regular key.
    """
    return union_all(
        transform(subset.rows_of(df)) for subset in split_by_skew(df, keys)
    )


def size_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"],
    max_matches: int | None = None,
    *,
    keep_groups: bool = True,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run a :func:`skew_join` whose partition sizes stay bounded as the tables grow.

    With ``keep_groups``, rows that share the first key stay in one partition, so a downstream
    aggregation within those groups is done before its shuffle. ``condense`` combines right-side
    rows with the same key, reusing that side's shuffle.
    """
    max_matches = (
        get_max_group_size(right, keys) if max_matches is None else max_matches
    )
    key_weights = [df.select(keys[0], lit(1).alias(WEIGHT_COL)) for df in (left, right)]
    if max_matches > FEW_MATCHES_THRESHOLD:
        # A key with high fan-out may need salting, so force its group to count as hot.
        hot_weight = lit(get_max_group_rows(left.sparkSession) + 1).alias(WEIGHT_COL)
        high_fanout_keys = _count_group_sizes(right, keys).filter(
            col("_size") > FEW_MATCHES_THRESHOLD
        )
        key_weights.append(high_fanout_keys.select(keys[0], hot_weight).distinct())
    non_skewed, *skewed = split_by_skew(union_all(key_weights), keys[:1], WEIGHT_COL)
    if non_skewed.n_tasks is None:
        return skew_join(left, condense(right), keys, how, max_matches)

    if keep_groups:
        joined = non_skewed.join(
            non_skewed.rows_of(left), condense(non_skewed.rows_of(right)), keys, how
        )
    else:
        partitioned_left, partitioned_right = (
            non_skewed.deal(non_skewed.restrict(df), keys) for df in (left, right)
        )
        joined = partitioned_left.join(
            condense(partitioned_right).hint("merge"), list(keys), how
        )
    skewed_joins = (
        skew_join(
            subset.rows_of(left),
            condense(subset.rows_of(right)),
            keys,
            how,
            max_matches,
        )
        for subset in skewed
    )
    return union_all([joined, *skewed_joins])


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"],
    max_matches: int | None = None,
) -> DataFrame:
    """Join two DataFrames, handling key skew on the left side, the right side or both.

    Adaptive query execution (AQE) splits large left-side partitions, which is enough when fan-out
    is low. It does not account for a key's output size, the product of its left and right row
    counts, so keys with a large product are salted and joined separately. ``max_matches`` is the
    maximum number of rows per key in ``right``, and is computed if not provided.
    """
    keys = list(keys)
    if (
        get_max_group_size(right, keys) if max_matches is None else max_matches
    ) <= FEW_MATCHES_THRESHOLD:
        return left.join(right, keys, how)
    salt_grids = materialize(_compute_salt_grids(left, right, keys))
    n_hot = salt_grids.count()
    if n_hot == 0:
        return left.join(right, keys, how)

    salt_grids = broadcast_within_limit(salt_grids, n_hot)
    non_skewed_left, non_skewed_right = (
        df.join(salt_grids, keys, "left_anti") for df in (left, right)
    )
    salted_join = _salt_hot_keys(left, salt_grids, keys, "_across", "_down").join(
        _salt_hot_keys(right, salt_grids, keys, "_down", "_across"),
        [*keys, "_across", "_down"],
    )
    return non_skewed_left.join(non_skewed_right, keys, how).unionByName(
        salted_join.drop("_across", "_down")
    )


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the keys whose join output is too large for one task, with each side's salt count."""
    match_counts = (
        _count_group_sizes(right, keys)
        .filter(col("_size") > FEW_MATCHES_THRESHOLD)
        .toDF(*keys, "_matches")
    )
    n_left = coalesce("_size", lit(1)).cast("double")
    n_right = col("_matches")
    target_buckets = ceil(n_left * n_right / get_max_group_rows(left.sparkSession))
    n_buckets = least(
        target_buckets, lit(TILES_PER_TASK * get_shuffle_partitions(left.sparkSession))
    )
    # Equal left and right row counts per bucket minimize row replication.
    n_left_salts = least(ceil(sqrt(n_buckets * n_left / n_right)), n_buckets)
    hot_keys = match_counts.join(_count_group_sizes(left, keys), keys, "left").filter(
        n_buckets > 1
    )
    return hot_keys.select(
        *keys,
        n_left_salts.alias("_across"),
        ceil(n_buckets / n_left_salts).alias("_down"),
    )


def _salt_hot_keys(
    df: DataFrame,
    salt_grids: DataFrame,
    keys: list[str],
    salt_col: str,
    other_salt_col: str,
) -> DataFrame:
    """Assign each row of a hot key one salt and replicate it across the other side's salts.

    Duplicate rows are numbered first, so they spread across salts and do so deterministically
    when a task is retried.
    """
    numbered = repeat_rows(
        deduplicate_with_counts(df.join(salt_grids, keys)), WEIGHT_COL, "_number"
    )
    return (
        numbered.withColumn(
            salt_col, pmod(F.hash(*df.columns) + col("_number"), col(salt_col))
        )
        .withColumn(other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1)))
        .drop(WEIGHT_COL, "_number")
        # An explicit partition count prevents AQE from coalescing the small input partitions.
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, "_across", "_down")
    )
