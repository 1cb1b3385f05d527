"""Token id storage in Arrow stream files that a trainer can memory-map.

Documents are concatenated in id order and packed into fixed-length sequences. Each file has one
row per sequence:

    input_ids       fixed-size list of uint16, or uint32 for a large vocabulary
    attention_mask  fixed-size list of booleans, false for the padding at the end of the file
    doc_ids         ids of the documents that end in this sequence
    doc_ends        exclusive end offset of each of those documents within the sequence

Boundaries are stored because the EOS token may also occur inside a text. The Parquet table `manifest`
lists the files in order. Each task attempt writes its own file and only the committed attempt is
recorded in the manifest, so a lost executor leaves at most an orphaned file that is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.documents import select_keyed_texts
from matchlake.llm.scans import exclusive_prefix_sum
from matchlake.llm.tasks import resolve_filesystem, map_partitions
from matchlake.llm.tokenizer import ENCODE_BATCH_BYTES, Encoder
from matchlake.operators.skew import get_shuffle_task_count
from matchlake.sources import files

TOKENS_PER_BATCH = 1 << 20
_MANIFEST_SCHEMA = (
    "shard int, file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    sequence_length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Tokenize each text in full, append the EOS token and write one file per document id range to `folder`.

    Null or empty texts produce only the EOS token, and long texts span multiple sequences. Every row is
    written, including duplicates. Null ids sort first, and ties on id are broken by text hash.
    An empty table produces a store with no shard files. Fails if `folder` already contains a store.
    """
    store = TokenStore(docs.sparkSession, folder)
    texts = select_keyed_texts(docs, id_column, text_column).select("key.*", "text")
    sorted_df = texts.repartitionByRange("doc_id", "text_hash").sortWithinPartitions(
        "doc_id", "text_hash"
    )
    write = partial(
        _write_shard, folder=store.folder, encoder=encoder, length=sequence_length
    )
    map_partitions(
        sorted_df, write, _MANIFEST_SCHEMA, ENCODE_BATCH_BYTES
    ).write.parquet(f"{store.folder}/manifest")
    return store


class TokenStore:
    """A folder of token shards and their manifest, written by `write_token_store`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    def manifest(self) -> DataFrame:
        """Return one row per shard file with its `path`, counts, and `first_token` and `first_sequence` offsets."""
        shards = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            files.escape_glob(f"{self.folder}/manifest")
        )
        return shards.select(
            "*",
            F.concat(F.lit(f"{self.folder}/"), "file").alias("path"),
            exclusive_prefix_sum("n_tokens", [], ["shard"]).alias("first_token"),
            exclusive_prefix_sum("n_sequences", [], ["shard"]).alias("first_sequence"),
        )

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Read each document's `doc_id`, `start`, `n_tokens` and `ids`. `start` is its unpadded global token offset.

        `ids` includes the EOS token. It is an array or, with `as_bytes`, packed little-endian uint32 values.
        """
        shards = (
            self.manifest()
            .select("path", "first_token")
            .repartition(get_shuffle_task_count(self.spark))
        )
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
        return map_partitions(
            shards, partial(_read_documents, as_bytes=as_bytes), schema
        )


class SequenceReader:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str) -> None:
        filesystem, resolved_path = resolve_filesystem(path)
        with filesystem.open_input_file(resolved_path) as source:
            self.buffer = source.read_buffer()
        self._batches = list(pa.ipc.open_stream(self.buffer))

    def __len__(self) -> int:
        return len(self._batches[0]) * (len(self._batches) - 1) + len(self._batches[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of `buffer`."""
        batch_index, row_index = divmod(range(len(self))[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


def _write_shard(
    texts: Iterator[pa.RecordBatch], folder: str, encoder: Encoder, length: int
) -> Iterator[list]:
    batches = _pack_sequences(texts, encoder, length)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    filename = f"tokens-{shard_id:06d}-{uuid.uuid4().hex}.arrows"
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    counts = np.zeros(3, dtype=np.int64)
    with filesystem.open_output_stream(f"{path}/{filename}") as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            counts += (
                len(batch["doc_ids"].values),
                batch["attention_mask"].values.true_count,
                len(batch),
            )
    yield [[shard_id], [filename], *counts[:, None]]


def _pack_sequences(
    texts: Iterator[pa.RecordBatch], encoder: Encoder, length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize `texts` and yield batches of packed sequences. All but the last have the same number of rows."""
    capacity = max(1, TOKENS_PER_BATCH // length) * length
    ids = np.empty(0, encoder.dtype)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch in texts:
        batch_ids, batch_ends = encoder.encode(batch["text"])
        ids, ends = np.concatenate([ids, batch_ids]), np.concatenate(
            [ends, batch_ends + len(ids)]
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        while len(ids) >= capacity:
            n_complete_docs = int(np.searchsorted(ends, capacity, side="right"))
            yield _build_sequence_batch(
                ids[:capacity],
                ends[:n_complete_docs],
                doc_ids[:n_complete_docs],
                length,
            )
            ids = ids[capacity:]
            ends = ends[n_complete_docs:] - capacity
            doc_ids = doc_ids[n_complete_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, ends, doc_ids, length)


def _build_sequence_batch(
    ids: np.ndarray, ends: np.ndarray, doc_ids: pa.Array, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    list_offsets = np.searchsorted(
        ends, np.arange(0, len(ids) + length, length), side="right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(ids, padding), length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), length
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, ((ends - 1) % length + 1).astype(np.int32)
            ),
        }
    )


def _read_documents(shards: Iterator[pa.RecordBatch], as_bytes: bool) -> Iterator[list]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in shards):
        filesystem, path = resolve_filesystem(shard["path"])
        token_offset, ids = shard["first_token"], np.empty(0, "<i4")
        with filesystem.open_input_stream(path) as source:
            for batch in pa.ipc.open_stream(source):
                row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
                ends = (
                    len(ids)
                    + row_indices * batch["input_ids"].type.list_size
                    + batch["doc_ends"].flatten().to_numpy()
                )
                bounds = np.concatenate([[0], ends])
                ids = np.concatenate(
                    [ids, batch["input_ids"].flatten().to_numpy().astype("<i4")]
                )
                if as_bytes:
                    doc_tokens = [
                        ids[start:end].tobytes() for start, end in zip(bounds, ends)
                    ]
                else:
                    doc_tokens = pa.ListArray.from_arrays(bounds, ids)
                yield [
                    batch["doc_ids"].flatten(),
                    token_offset + bounds[:-1],
                    np.diff(bounds),
                    doc_tokens,
                ]
                token_offset, ids = token_offset + bounds[-1], ids[bounds[-1] :]
