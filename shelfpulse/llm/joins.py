"""Join helpers that bound memory use and handle data skew for inputs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from shelfpulse.limits import get_max_broadcast_rows, get_max_group_rows
from shelfpulse.workspace import stage


def with_hash_join_hint(df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is small, else a shuffle hash join, to avoid a sort."""
    can_broadcast = size <= get_max_broadcast_rows(df.sparkSession)
    return df.hint("broadcast" if can_broadcast else "shuffle_hash")


def materialize_build_side(df: DataFrame, list_column: str | None = None) -> DataFrame:
    """Stage a narrow table and apply :func:`with_hash_join_hint`, sized by rows plus list elements."""
    staged = stage(df, "join-side")
    row_size = F.size(list_column) + 1 if list_column else lit(1)
    return with_hash_join_hint(
        staged, staged.agg(zeroifnull(F.sum(row_size))).first()[0]
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    size: str,
    how: str,
    spread: str = "doc_id",
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table, salting skewed join keys.

    ``lookup`` must be unique on ``key``, with each key's row count in the ``size`` column, which is
    dropped from the result. A small lookup table is broadcast. Otherwise, rows with skewed keys are
    salted by their ``spread`` column, and the matching lookup rows are replicated for each salt.
    """
    spark = rows.sparkSession
    max_group_rows = get_max_group_rows(spark)
    max_broadcast_rows = get_max_broadcast_rows(spark)
    is_skewed = col(size) > max_group_rows
    n_keys, n_skewed = lookup.agg(count("*"), count_if(is_skewed)).first()
    if n_keys <= max_broadcast_rows:
        return rows.join(broadcast(lookup.drop(size)), key, how)
    if not n_skewed:
        return rows.join(lookup.drop(size), key, how)

    # If there are too many skewed keys to broadcast, salt only the largest. Each remaining key
    # then accounts for a tiny fraction of the rows.
    skewed_keys = (
        lookup.filter(is_skewed)
        .orderBy(desc(size), key)
        .limit(max(max_broadcast_rows, 1))
    )
    salt_counts = broadcast(
        skewed_keys.select(key, ceil(col(size) / max_group_rows).alias("_n_salts"))
    )
    n_salts = coalesce("_n_salts", lit(1))
    salted = rows.join(salt_counts, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread), n_salts)
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated = (
        lookup.join(salt_counts, key, "left")
        .withColumn("_salt", all_salts)
        .drop(size, "_n_salts")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt", "_n_salts")
