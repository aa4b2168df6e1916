"""Equal-width and equal-frequency binning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, least, lit, when

from shelfpulse.columns import ColumnLike, as_column
from shelfpulse.functions.arithmetic import sum_columns
from shelfpulse.operators.quantiles import compute_cut_points, exact_quantiles
from shelfpulse.operators.rows import drop_nulls

N_BINS = 50


def compute_histogram(
    df: DataFrame, value: ColumnLike, n_bins: int, weight: str | None = None
) -> DataFrame:
    """Count the non-null values in equal-width bins, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. If all values are equal,
    the range is widened by 0.5 on each side. One pass finds the range and a second one counts.
    """
    row_weight = (lit(1) if weight is None else col(weight)).alias("hit")
    values = drop_nulls(
        df.select(as_column(value).cast("double").alias("value"), row_weight), "value"
    )
    low, high = values.agg(F.min("value"), F.max("value")).first()
    bins = df.sparkSession.range(0 if low is None else n_bins, numPartitions=1)
    if low == high:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5
    width = (high - low) / n_bins

    def bin_edge(index: Column) -> Column:
        return when(index == n_bins, high).otherwise(index * width + low)

    # Floating-point division can be off in the last bit, so check the estimate against the edges.
    x, estimated_bin = col("value"), col("guess")
    corrected_bin = when(x < bin_edge(estimated_bin), estimated_bin - 1).when(
        x >= bin_edge(estimated_bin + 1), estimated_bin + 1
    )
    binned_values = values.withColumn("guess", floor((x - low) / width)).select(
        least(corrected_bin.otherwise(estimated_bin), lit(n_bins - 1)).alias("bin"),
        "hit",
    )
    return (
        binned_values.unionByName(
            bins.select(col("id").alias("bin"), lit(0).alias("hit"))
        )
        .groupBy("bin")
        .agg(
            bin_edge(col("bin")).alias("lower_edge"),
            bin_edge(col("bin") + 1).alias("upper_edge"),
            F.sum("hit").alias("n_values"),
        )
    )


def compute_quantile_edges(
    df: DataFrame,
    value: ColumnLike,
    probabilities: Sequence[float],
    weight: str | None = None,
) -> list[float]:
    """Return exact quantiles as sorted, deduplicated bin edges, so equal values share a bin."""
    if weight is None:
        (edges,) = compute_cut_points(df, [value], probabilities)
    else:
        quantiles = {f"edge{i}": p for i, p in enumerate(probabilities)}
        edges = (
            exact_quantiles(df, [], value, quantiles, weight).select(*quantiles).first()
        )
    return sorted({edge for edge in edges if edge is not None})


def bin_index(value: ColumnLike, inner_edges: Sequence[float]) -> Column:
    """Return the 1-based bin index of a value. A value on an edge belongs to the lower bin."""
    value = as_column(value)
    base_index = when(value.isNotNull(), lit(1).cast("bigint"))
    return sum_columns(
        [base_index, *((value > edge).cast("bigint") for edge in inner_edges)]
    )


def assign_quantile_bins(
    df: DataFrame, value: str, n_bins: int, name: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each row to an equal-frequency bin, stored in column ``name``.

    Returns the binned rows and a table of bins with their ``lower`` and ``upper`` edges. The bin
    is null for null values, and for all rows if there are fewer than two distinct edges.
    """
    edges = compute_quantile_edges(df, value, [i / n_bins for i in range(n_bins + 1)])
    assigned_bin = when(lit(len(edges) > 1), bin_index(value, edges[1:-1]))
    return df.withColumn(name, assigned_bin), _build_bin_table(
        df.sparkSession, edges, name
    )


def _build_bin_table(
    spark: SparkSession, edges: Sequence[float], name: str
) -> DataFrame:
    edge_array = lit(list(edges)).cast("array<double>")
    index = col("id").cast("int")
    return spark.range(1, max(len(edges), 1), numPartitions=1).select(
        col("id").alias(name),
        get(edge_array, index - 1).alias("lower"),
        get(edge_array, index).alias("upper"),
    )
