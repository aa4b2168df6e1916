"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` collects all values of a group in one task, which fails for groups such
as "all non-holiday weeks". This module never collects or sorts a large group:

1. The first pass counts values per *bucket* (``_cell``), a set of values that share their leading
   bits. Cumulative counts over the buckets identify the few that contain the target ranks.
2. The second pass keeps only the values in those buckets, a few thousandths of the rows,
   deduplicates them with counts and sorts them.

Buckets that are still too large are first split into finer ones. A double has a fixed number of
bits, so at most two refinement steps are needed, regardless of the data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    when,
)

from shelfpulse.columns import ColumnLike, as_column
from shelfpulse.functions.arithmetic import round_to_bits
from shelfpulse.limits import get_max_group_rows
from shelfpulse.operators.rows import drop_nulls
from shelfpulse.workspace import broadcast_within_limit, materialize

# Maps output column names to probabilities.
Quantiles = Mapping[str, float]

MEDIAN = {"median": 0.5}
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Percentiles used to summarize a distribution.
PERCENTILE_LEVELS = (1, 5, 25, 50, 75, 95, 99)
PERCENTILES = {f"p{percent}": percent / 100 for percent in PERCENTILE_LEVELS}

# Leading bits that define a bucket at each level. Each bucket splits into about 2**16 finer ones.
COARSE_BITS = 7
REFINEMENT_BITS = (23, 39)


class _QuantilePosition:
    """SQL expressions locating a quantile between two zero-based ranks of ``n`` sorted values.

    Decimal arithmetic keeps the position exact when the quantile falls directly on a value.
    """

    def __init__(self, n: str, probability: float) -> None:
        if not 0 <= probability <= 1:
            raise ValueError(
                f"A quantile needs a probability from 0 to 1, not {probability}."
            )
        self.position = f"({n} - 1) * {round(probability, 15)}BD"
        self.ranks = (
            f"bigint(floor({self.position}))",
            f"bigint(ceil({self.position}))",
        )

    def interpolate(self, lower: str, upper: str) -> Column:
        return expr(f"{lower} + ({upper} - {lower}) * double({self.position} % 1)")


def _contains_rank_sql(rank: str) -> str:
    return f"_below <= {rank} AND {rank} < _below + _size"


def array_quantile(sorted_values: str, probability: float) -> Column:
    """Return a quantile of each array in a column of sorted arrays, or null for an empty array."""
    position = _QuantilePosition(f"size({sorted_values})", probability)
    return position.interpolate(
        *(f"get({sorted_values}, int({rank}))" for rank in position.ranks)
    )


def bucket_weighted_values(
    df: DataFrame, keys: Sequence[str], value: ColumnLike, weight: str | None
) -> DataFrame:
    """Return the keys, ``_value``, ``_weight`` and ``_cell``, the center of the coarse bucket.

    Nulls become 0 with weight 0, so an all-null group still produces an output row.
    """
    value = as_column(value).cast("double")
    row_weight = lit(1) if weight is None else col(weight)
    values = drop_nulls(df, *keys).select(
        *keys,
        coalesce(value, lit(0.0)).alias("_value"),
        when(value.isNull(), 0).otherwise(row_weight).cast("bigint").alias("_weight"),
    )
    return values.withColumn("_cell", round_to_bits("_value", COARSE_BITS))


def count_buckets(
    values: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate :func:`bucket_weighted_values` to one row per group and bucket (first pass).

    Each row has the bucket's ``_size``, the count of values ``_below`` it, the group count ``n``
    and any additional ``aggregates``.
    """
    buckets = values.groupBy(*keys, "_cell").agg(
        F.sum("_weight").alias("_size"), *aggregates
    )
    running_window = Window.partitionBy(*keys).orderBy("_cell")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size_sum = F.sum("_size")
    return buckets.withColumns(
        {
            "_below": size_sum.over(running_window) - col("_size"),
            "n": size_sum.over(group_window),
        }
    )


def select_quantiles(
    values: DataFrame,
    buckets: DataFrame,
    keys: Sequence[str],
    quantiles: Quantiles,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with ``n``, ``passthrough_cols`` and the quantiles (second pass).

    The passthrough columns of ``buckets`` must be constant within each group.
    """
    group_cols = [*keys, "n", *passthrough_cols]
    positions = {
        name: _QuantilePosition("n", probability)
        for name, probability in quantiles.items()
    }
    ranks = [rank for position in positions.values() for rank in position.ranks]
    is_target_bucket = " OR ".join(["n = 0", *map(_contains_rank_sql, ranks)])

    def get_bucket_values(
        target_buckets: DataFrame, df: DataFrame, bucket_cols: list[str]
    ) -> tuple[DataFrame, int]:
        """Return the distinct values in the target buckets and the size of the largest bucket."""
        selected = materialize(
            target_buckets.select(*group_cols, *bucket_cols, "_below", "_size")
        )
        n_selected, max_bucket_size = selected.selectExpr(
            "count(*)", "coalesce(max(_size), 0)"
        ).first()
        bucket_values = df.select(*keys, *bucket_cols, "_value", "_weight").join(
            broadcast_within_limit(selected, n_selected), [*keys, *bucket_cols]
        )
        grouped = bucket_values.groupBy(
            *group_cols, col("_below").alias("_start"), "_value"
        )
        return grouped.agg(F.sum("_weight").alias("_weight")), max_bucket_size

    def filter_target_buckets(sub_buckets: DataFrame) -> DataFrame:
        """Keep sub-buckets containing a target rank. ``_start`` is the parent bucket's first rank."""
        running_size = F.sum("_size").over(
            Window.partitionBy(*keys, "_start").orderBy("_cell")
        )
        return sub_buckets.withColumn(
            "_below", running_size + expr("_start - _size")
        ).filter(is_target_bucket)

    candidates, max_bucket_size = get_bucket_values(
        buckets.filter(is_target_bucket), values, ["_cell"]
    )
    for bits in REFINEMENT_BITS:
        if max_bucket_size <= get_max_group_rows(values.sparkSession):
            break
        candidates = materialize(candidates).withColumn(
            "_cell", round_to_bits("_value", bits)
        )
        sub_buckets = candidates.groupBy(*group_cols, "_start", "_cell").agg(
            F.sum("_weight").alias("_size")
        )
        candidates, max_bucket_size = get_bucket_values(
            filter_target_buckets(sub_buckets), candidates, ["_start", "_cell"]
        )

    single_value_buckets = candidates.withColumnsRenamed(
        {"_value": "_cell", "_weight": "_size"}
    )
    # The final window and the aggregation after it share one shuffle.
    partitioned = (
        single_value_buckets.repartition(*keys)
        if keys
        else single_value_buckets.coalesce(1)
    )
    rank_values_sql = ", ".join(
        f"max(if({_contains_rank_sql(rank)}, _cell, NULL))" for rank in ranks
    )
    rank_values = (
        filter_target_buckets(partitioned)
        .groupBy(*keys)
        .agg(
            expr("coalesce(max(n), 0) AS n"),
            *(F.max(name).alias(name) for name in passthrough_cols),
            expr(f"array({rank_values_sql}) AS _found"),
        )
    )
    interpolated = {
        name: position.interpolate(f"_found[{2 * i}]", f"_found[{2 * i + 1}]")
        for i, (name, position) in enumerate(positions.items())
    }
    return rank_values.withColumns(interpolated).drop("_found")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnLike,
    quantiles: Quantiles,
    weight: str | None = None,
) -> DataFrame:
    """Compute the count ``n`` and the quantiles of each large group in two passes over ``df``."""
    values = bucket_weighted_values(df, keys, value, weight)
    return select_quantiles(values, count_buckets(values, keys), keys, quantiles)


def compute_cut_points(
    summary: DataFrame, measures: Sequence[ColumnLike], probabilities: Sequence[float]
) -> list[list[float | None]]:
    """Return the table-wide quantiles of each of a small number of measures.

    ``summary`` should be cheap to read because it is counted first: a small table is sorted in a
    single task, and a large one uses :func:`exact_quantiles`.
    """
    values = [as_column(measure).cast("double") for measure in measures]
    quantiles = {f"cut{i}": probability for i, probability in enumerate(probabilities)}
    if summary.count() <= get_max_group_rows(summary.sparkSession):
        sorted_arrays = array(*(sort_array(collect_list(value)) for value in values))
        cut_points = (
            summary.agg(sorted_arrays.alias("lists"))
            .select(posexplode("lists").alias("measure", "sorted"))
            .withColumns(
                {name: array_quantile("sorted", p) for name, p in quantiles.items()}
            )
            .drop("sorted")
        )
    else:
        unpivoted = summary.select(posexplode(array(*values)).alias("measure", "value"))
        cut_points = exact_quantiles(unpivoted, ["measure"], "value", quantiles)
    return [[row[name] for name in quantiles] for row in sorted(cut_points.collect())]
