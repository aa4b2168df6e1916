"""Helpers for running vectorised Python functions over DataFrames in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.llm.arrays import sizes_to_offsets, list_offsets, run_offsets
from shelfpulse.session import set_defaults

# Target chunk size, in bytes of text or list elements. A chunk's last value may exceed the limit.
CHUNK_SIZE = 1 << 21

# The JVM and Python each hold a full batch in memory, and batches larger than a few chunks bring
# no benefit. Values set by the cluster or the caller take precedence.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_SIZE)}

# Join key that matches results to input rows even when ids are null or duplicated. Rows with the
# same key have the same text, and so the same result. The id avoids skew from duplicate texts.
ROW_KEY = ["_id_key", "_text_key"]

Columns = Sequence[np.ndarray | pa.Array | list]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the ``ROW_KEY`` columns, which are never null."""
    key_exprs = (zeroifnull(col("doc_id").cast("long")), xxhash64("text"))
    return docs.withColumns(dict(zip(ROW_KEY, key_exprs)))


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except ``doc_id`` and ``text`` to avoid collisions with added columns."""
    names = enumerate(docs.columns)
    return docs.toDF(
        *(name if name in ("doc_id", "text") else f"_hidden{i}" for i, name in names)
    )


def restore_passthrough_columns(
    result: DataFrame, docs: DataFrame, *added_cols: str
) -> DataFrame:
    """Select the columns of ``docs`` under their original names, followed by ``added_cols``."""
    name_pairs = [
        pair
        for pair in zip(alias_passthrough_columns(docs).columns, docs.columns)
        if pair[1] not in added_cols
    ]
    return result.select(
        *(col(alias).alias(name) for alias, name in name_pairs), *added_cols
    )


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Split an array of texts or lists into slices of about ``size`` bytes or elements.

    Struct arrays are sized by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    if pa.types.is_nested(values.type):
        offsets = list_offsets(values)
    else:
        offsets = sizes_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    return (
        slice(*span) for span in pairwise(run_offsets(offsets[:-1] // size).tolist())
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    input_col: Column | str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of ``input_col`` and add its output columns, described by ``ddl``.

    Only the input column is serialized to Python, and Spark can still prune the others.
    """
    set_defaults(df.sparkSession, ARROW_DEFAULTS)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in iter_chunk_slices(values):
                yield _to_record_batch(
                    func(values[chunk]), arrow_schema
                ).to_struct_array()

    # The inline generator blocks filter pushdown, which would otherwise evaluate the UDF twice.
    return df.drop(*schema.names).select("*", inline(array(compute_columns(input_col))))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns instead of record batches."""
    set_defaults(df.sparkSession, ARROW_DEFAULTS)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(map_partition, schema)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of their ``text`` column."""
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


def map_text_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Map each chunk of rows, sized by its ``text`` column, to any number of output rows."""
    return map_batches(df, lambda batches: map(func, iter_text_chunks(batches)), ddl)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by an integer key.

    Unlike ``applyInArrow``, this processes many small groups per call. The caller must limit the
    group size.
    """
    grouped = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        grouped, lambda batches: map(func, _rebatch_by_group(batches, key)), ddl
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
