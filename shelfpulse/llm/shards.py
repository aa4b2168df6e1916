"""Shuffle integer columns as compressed blocks, for tables with one row per token.

Spark's per-row overhead is several times the few bytes of data in such a row. This module uses
RDDs because later jobs can reuse an RDD's shuffle output, whereas a DataFrame would have to
persist a second copy.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark import RDD

from shelfpulse.llm.arrays import run_offsets

# Maximum number of blocks a task splits a table into. Higher shard counts use a multi-stage
# shuffle, so blocks stay large regardless of cluster size.
FAN_OUT = 1024


class ShuffleTable(NamedTuple):
    """Rows of one kind, stored as a matrix of uint64 columns, with each row's target shard."""

    kind: Hashable
    targets: np.ndarray
    columns: np.ndarray


class ShardInbox:
    """The shuffle blocks received by one shard, grouped by kind."""

    def __init__(self, shard: int, blocks: Iterable[tuple]) -> None:
        self.shard, self.blocks = shard, defaultdict(list)
        for _, (kind, *block) in blocks:
            self.blocks[kind].append(block)

    def take(self, kind: Hashable) -> np.ndarray:
        """Remove the blocks of the given kind and return their decompressed columns."""
        blocks = self.blocks.pop(kind)
        decompress = zstandard.ZstdDecompressor().decompress
        row_counts = [n_rows for n_rows, _, _ in blocks]
        columns = np.zeros((len(blocks[0][1]), sum(row_counts), 8), np.uint8)
        for (n_rows, byte_widths, data), end in zip(blocks, np.cumsum(row_counts)):
            byte_planes = np.frombuffer(decompress(data), np.uint8).reshape(-1, n_rows)
            for (column, byte_index), plane in zip(
                _used_bytes(byte_widths), byte_planes
            ):
                columns[column, end - n_rows : end, byte_index] = plane
        return columns.view("<u8")[:, :, 0]


def deal(tables: RDD, n_shards: int, fan_out: int = FAN_OUT) -> RDD:
    """Shuffle an RDD of :class:`ShuffleTable` into blocks, placing shard i in partition i."""
    strides = [1]
    while strides[-1] * fan_out < n_shards:
        strides.append(strides[-1] * fan_out)
    for stride in reversed(strides):
        blocks = tables.mapPartitionsWithIndex(
            partial(_partition_tables, stride, n_shards)
        )
        blocks = blocks.partitionBy(n_shards, int)
        tables = blocks.mapPartitionsWithIndex(_forward_blocks)
    return blocks


def collect_shard_inboxes(kind: Hashable, *shuffled_rdds: RDD) -> RDD:
    """Merge shuffled RDDs into one :class:`ShardInbox` per shard that has rows of ``kind``.

    A union of co-partitioned RDDs merges their partitions and needs a single Python worker,
    whereas zipping them would start two for each.
    """
    merged = reduce(RDD.union, shuffled_rdds)
    inboxes = merged.mapPartitionsWithIndex(
        lambda shard, blocks: [ShardInbox(shard, blocks)]
    )
    return inboxes.filter(lambda inbox: kind in inbox.blocks)


def _used_bytes(byte_widths: list[int]) -> list[tuple[int, int]]:
    return [
        (column, byte_index)
        for column, width in enumerate(byte_widths)
        for byte_index in range(width)
    ]


def _partition_tables(
    stride: int, n_shards: int, task: int, tables: Iterable[ShuffleTable]
) -> Iterator[tuple]:
    # Unlike a for loop, this releases each table before the next one is built.
    return chain.from_iterable(
        map(partial(_partition_table, stride, n_shards, task), tables)
    )


def _partition_table(
    stride: int, n_shards: int, task: int, table: ShuffleTable
) -> Iterator[tuple]:
    """Route each row to a shard in the bucket of ``stride`` shards that contains its target."""
    kind, targets, columns = table
    if stride > 1:
        columns = np.vstack([targets.astype(np.uint64), columns])
    buckets = targets // stride
    # Each task has few buckets, and 16-bit keys can be radix sorted in linear time.
    order = np.argsort(buckets.astype(np.uint16), kind="stable")

    # Split into byte planes: bytes of equal significance compress much better when contiguous.
    byte_widths = [
        (int(max_value).bit_length() + 7) // 8
        for max_value in columns.max(axis=1, initial=1)
    ]
    column_bytes = (
        columns.take(order, axis=1).astype("<u8", copy=False)[:, :, None].view(np.uint8)
    )
    byte_planes = np.array(
        [
            column_bytes[column, :, byte_index]
            for column, byte_index in _used_bytes(byte_widths)
        ]
    )
    compress = zstandard.ZstdCompressor(1).compress
    for start, end in pairwise(run_offsets(buckets[order]).tolist()):
        first_shard = int(buckets[order[start]]) * stride
        block = (
            kind,
            end - start,
            byte_widths,
            compress(byte_planes[:, start:end].copy()),
        )
        yield first_shard + task % min(stride, n_shards - first_shard), block


def _forward_blocks(shard: int, blocks: Iterable[tuple]) -> Iterator[ShuffleTable]:
    inbox = ShardInbox(shard, blocks)
    for kind in list(inbox.blocks):
        columns = inbox.take(kind)
        yield ShuffleTable(kind, columns[0], columns[1:])
