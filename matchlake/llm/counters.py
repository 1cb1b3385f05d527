"""Count hashed features across a corpus using a fixed number of buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.llm.tasks import map_partitions

# Number of buckets per shuffled chunk. Chunks are sparse: only non-zero counts are serialized.
CHUNK_SIZE = 2048
_CHUNK_SCHEMA = "slab int, places binary, counts binary"


def count_hashes(
    df: DataFrame, hash_fn: Callable[[pa.RecordBatch], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count how often `hash_fn` returns each index in `range(num_buckets)` across all rows.

    Each task computes partial counts, which are then summed by chunk, so the driver collects at most
    `num_buckets` counters regardless of the number of rows or tasks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(num_buckets, dtype=np.int64)
        for batch in batches:
            np.add.at(counts, hash_fn(batch), 1)
        yield _serialize_chunks(counts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        yield _serialize_chunks(_sum_chunks(batches, num_buckets))

    totals = map_partitions(
        map_partitions(df, count_partition, _CHUNK_SCHEMA).repartition("slab"),
        merge,
        _CHUNK_SCHEMA,
    )
    return _sum_chunks(totals.toArrow().to_batches(), num_buckets)


def _serialize_chunks(counts: np.ndarray) -> list:
    nonzero_indices = np.flatnonzero(counts)
    chunk_ids, starts = np.unique(nonzero_indices // CHUNK_SIZE, return_index=True)
    groups = np.split(nonzero_indices, starts)[1:]
    return [
        chunk_ids,
        [(idx % CHUNK_SIZE).astype("<u2").tobytes() for idx in groups],
        [counts[idx].tobytes() for idx in groups],
    ]


def _sum_chunks(batches: Iterator[pa.RecordBatch], num_buckets: int) -> np.ndarray:
    totals = np.zeros(num_buckets, dtype=np.int64)
    for batch in batches:
        for chunk_id, offsets, counts in zip(*batch.to_pydict().values()):
            totals[chunk_id * CHUNK_SIZE :][
                np.frombuffer(offsets, "<u2")
            ] += np.frombuffer(counts, np.int64)
    return totals
