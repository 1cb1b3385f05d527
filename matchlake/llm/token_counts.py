"""Per-document token counts for flat, unindexed token files.

Each file contains only little-endian token ids, with an EOS token after each document. Files are split
into blocks that are scanned for EOS tokens in parallel. A prefix scan over one summary row per block then
gives the number of documents preceding each block and the start offset of its first document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.scans import exclusive_prefix_sum
from matchlake.llm.tasks import resolve_filesystem, map_partitions
from matchlake.operators.skew import repartition_across_cores
from matchlake.sources.files import escape_glob
from matchlake.sources.scratch import materialize

BLOCK_TOKENS = 1 << 22
_BLOCK_SCHEMA = "path string, block bigint, n_ends bigint, last_end bigint, open_end bigint, ends array<bigint>"


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the `path` and `length` in bytes of files under `folder` that match `pattern`, without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(escape_glob(folder)).select("path", "length")


def count_tokens(
    token_files: DataFrame,
    end_id: int,
    dtype: str | np.dtype = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens in each document of the files listed in `token_files` by `path` and `length`.

    Returns `path`, the document's zero-based `ordinal` in its file, its `start` token offset, `n_tokens`
    including the EOS token (`end_id`), and `terminated`. Two consecutive EOS tokens produce an empty document
    of one token. Tokens after a file's last EOS form an unterminated document; a trailing partial id is ignored.
    Empty files and rows containing nulls are skipped, and duplicate file listings are counted once.
    """
    dtype = np.dtype(dtype)
    file_sizes = token_files.select(
        "path", F.expr(f"length div {dtype.itemsize}").alias("tokens")
    ).dropna()
    block_indices = F.sequence(F.lit(0), F.expr(f"(tokens - 1) div {block_tokens}"))
    blocks = (
        file_sizes.where("tokens > 0")
        .distinct()
        .withColumn("block", F.explode(block_indices))
    )
    find_ends = partial(
        _find_document_ends, end_id=end_id, dtype=dtype, block_tokens=block_tokens
    )
    doc_ends = materialize(
        map_partitions(
            repartition_across_cores(blocks, "path", "block"), find_ends, _BLOCK_SCHEMA
        )
    )

    block_offsets = doc_ends.select(
        "path",
        "block",
        exclusive_prefix_sum("n_ends", ["path"], ["block"]).alias("first_ordinal"),
        F.lag("last_end", default=0)
        .over(Window.partitionBy("path").orderBy("block"))
        .alias("first_start"),
    )
    documents = doc_ends.join(block_offsets, ["path", "block"]).select(
        "*", F.posexplode("ends").alias("place", "end")
    )
    start = F.coalesce(F.get("ends", F.col("place") - 1), "first_start")
    return documents.select(
        "path",
        (F.col("first_ordinal") + F.col("place")).alias("ordinal"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (~F.col("end").eqNullSafe(F.col("open_end"))).alias("terminated"),
    )


def _find_document_ends(
    blocks: Iterator[pa.RecordBatch], end_id: int, dtype: np.dtype, block_tokens: int
) -> Iterator[list]:
    """Yield one row of document end offsets for each block in which a document ends."""
    for row in chain.from_iterable(batch.to_pylist() for batch in blocks):
        start = row["block"] * block_tokens
        stop = min(start + block_tokens, row["tokens"])
        filesystem, path = resolve_filesystem(row["path"])
        with filesystem.open_input_file(path) as source:
            content = source.read_at(
                (stop - start) * dtype.itemsize, start * dtype.itemsize
            )
        ids = np.frombuffer(content, dtype, count=stop - start)
        ends = np.flatnonzero(ids == end_id) + start + 1
        unterminated_end = stop if stop == row["tokens"] and ids[-1] != end_id else None
        if unterminated_end:
            ends = np.append(ends, unterminated_end)
        if len(ends):
            yield [
                [row["path"]],
                [row["block"]],
                [len(ends)],
                ends[-1:],
                [unterminated_end],
                [ends],
            ]
