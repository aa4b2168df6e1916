"""Deterministic, exact-size sampling."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from shelfpulse.columns import SERIES_KEY, WEEK_COL, WEIGHT_COL
from shelfpulse.functions.dates import DAYS_PER_WEEK
from shelfpulse.workspace import broadcast_if_small

# Enough rows for a scatter plot, with a fixed seed to keep the plot reproducible.
SAMPLE_SIZE = 30_000
SAMPLE_SEED = 42

UNIFORM_BITS = 53

# Upper bound on a row's number of identical copies. Only bounds above FEW_COPIES_THRESHOLD are joined.
MAX_COPIES_COLUMN = "most_copies"
FEW_COPIES_THRESHOLD = 4


def with_max_copies(sales: DataFrame) -> DataFrame:
    """Add ``MAX_COPIES_COLUMN``, using counts that shuffle one row per series and 64-week bucket.

    Among n rows covering d distinct weeks, at most n - d + 1 can be identical.
    """
    week_index_sql = f"coalesce(unix_date({WEEK_COL}) div {DAYS_PER_WEEK}, 0)"
    bucketed = sales.withColumn(
        "_stretch", xxhash64(*SERIES_KEY, expr(f"{week_index_sql} >> 6"))
    )
    upper_bound = expr(
        f"count(*) - bit_count(bit_or(shiftleft(1L, int({week_index_sql} & 63)))) + 1"
    )
    bounds = bucketed.groupBy("_stretch").agg(upper_bound.alias(MAX_COPIES_COLUMN))
    high_bounds = broadcast_if_small(
        bounds.filter(col(MAX_COPIES_COLUMN) > FEW_COPIES_THRESHOLD)
    )
    bounded_sales = bucketed.join(high_bounds, "_stretch", "left").drop("_stretch")
    return bounded_sales.fillna({MAX_COPIES_COLUMN: FEW_COPIES_THRESHOLD})


def sample_rows(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` rows uniformly without replacement, or all rows if there are fewer.

    The sample depends on the data and the seed, not on row order or partitioning. If ``df`` has
    ``MAX_COPIES_COLUMN``, only the few rows that could be selected are shuffled.
    """
    max_copies = (
        col(MAX_COPIES_COLUMN) if MAX_COPIES_COLUMN in df.columns else lit(math.inf)
    )
    return sample_weighted(
        df.withColumn(WEIGHT_COL, lit(1)), sample_size, seed, max_copies
    )


def sample_weighted(
    df: DataFrame, sample_size: int, seed: int, max_copies: Column
) -> DataFrame:
    """Like :func:`sample_rows`, but each row counts ``weight`` times (the same for identical rows).

    Each row hashes to a uniform value ``u`` in [0, 1), and copy ``i`` of its ``w`` copies gets the
    sort key ``(u + i) / w``. The rows with the lowest sort keys are selected. A row's keys are
    evenly spaced, so the number below a threshold is known without exploding the copies. An upper
    bound on ``w`` filters out most rows before aggregation, and only slightly more than
    ``sample_size`` candidates reach the final sort.
    """
    columns = [
        name for name in df.columns if name not in (WEIGHT_COL, MAX_COPIES_COLUMN)
    ]
    n_rows = df.agg(F.sum(WEIGHT_COL)).first()[0] or 1
    # Oversample by ten standard deviations: the probability of too few candidates is below 1e-20.
    threshold = min(1.0, (sample_size + 10 * math.sqrt(sample_size) + 100) / n_rows)
    # xxhash64 skips nulls, so hash the null indicators as well.
    row_hash = xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))
    uniform = shiftrightunsigned(row_hash, 64 - UNIFORM_BITS) / float(2**UNIFORM_BITS)
    return (
        df.filter(uniform < max_copies * col(WEIGHT_COL) * threshold)
        .groupBy(*columns)
        .agg(F.sum(WEIGHT_COL).alias(WEIGHT_COL))
        .withColumn("_uniform", uniform)
        .withColumn("_candidates", ceil(col(WEIGHT_COL) * threshold - col("_uniform")))
        .filter(col("_candidates") > 0)
        .withColumn("_copy", explode(sequence(lit(0), col("_candidates") - 1)))
        .withColumn("_lot", (col("_uniform") + col("_copy")) / col(WEIGHT_COL))
        .orderBy("_lot", *columns)
        .limit(sample_size)
        .select(*columns)
    )
