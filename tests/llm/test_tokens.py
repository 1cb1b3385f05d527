"""Tests for the token store and separator scan, checked against full-text tokenization."""

import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from matchlake.llm import queries, tokenizer
from matchlake.llm.token_counts import count_tokens, list_token_files
from matchlake.llm.token_store import SequenceReader, write_token_store
from matchlake.llm.tokenizer import Encoder, tokenizer_path
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.load(spark, tokenizer_path(WORD_BPE), end_id=1)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_cached_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizer, "MEMORY_BYTES", 20_000)
    rng = Random(1)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85  \u0301ΣİJ\u030caB1'\".!🙂",
        "'s",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    loaded_encoder = Encoder.load(spark, tokenizer_path(name), end_id=1)
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)]
        for _ in range(5)
    ]
    actual = []
    for texts in batches:
        ids, end_offsets = loaded_encoder.encode(pa.array(["skipped", *texts])[1:])
        actual += [token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])]
    assert actual == reference_token_ids(name, sum(batches, []))


def test_store_round_trips_all_rows_in_id_order(spark, tmp_path, encoder):
    rng = Random(2)
    rows = [
        *EDGE_CASE_ROWS,
        (3, 'the end id is in "!! this'),
        *((100 - n, random_text(rng, 3 * n)) for n in range(60)),
    ]
    store = write_token_store(
        documents(spark, rows), str(tmp_path / "a store"), encoder, sequence_length=16
    )
    actual = sorted(store.documents().collect(), key=lambda row: row.start)

    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids(WORD_BPE, [text for _, text in rows]),
    )
    assert sort_rows([(row.doc_id, row.ids) for row in actual]) == sort_rows(
        list(expected)
    )
    assert [(row.doc_id,) for row in actual] == sort_rows([row[:1] for row in rows])
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]

    token_stream = []
    for shard in store.manifest().orderBy("shard").collect():
        sequences = SequenceReader(shard.path)
        assert (shard.first_token, shard.n_sequences) == (
            len(token_stream),
            len(sequences),
        )
        for ids, mask in sequences:
            assert len(ids) == len(mask) == 16
            token_stream += ids[mask.to_pylist()].tolist()
    assert token_stream == [token for row in actual for token in row.ids]
    with pytest.raises(AnalysisException):
        write_token_store(documents(spark, rows), store.folder, encoder)


def test_long_text_spans_batches_and_reads_are_zero_copy(spark, tmp_path):
    passage = random_text(Random(3), 1000)
    passage_ids, short_ids = reference_token_ids(WORD_BPE, [passage, "after"])
    long_ids = passage_ids[:-1] * 900 + [1]
    stored_df = queries.store_and_verify(
        documents(spark, [(1, f"{passage} " * 900), (2, "after")]), str(tmp_path)
    )
    checksums = [
        zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in (long_ids, short_ids)
    ]
    # An orphan file from a failed task is ignored because it is not in the manifest.
    (tmp_path / "tokens-000009-lost.arrows").write_bytes(b"half a file")
    assert collect_sorted_rows(stored_df) == [
        (1, 0, len(long_ids), checksums[0]),
        (2, len(long_ids), len(short_ids), checksums[1]),
    ]

    sequences = SequenceReader(min(tmp_path.glob("*.arrows")).as_uri())
    ids, mask = sequences[700]
    assert ids.tolist() == long_ids[700 * 2048 : 701 * 2048]
    for address in (ids.ctypes.data, mask.buffers()[1].address):
        assert 0 <= address - sequences.buffer.address < sequences.buffer.size


def test_empty_table_produces_empty_store(spark, tmp_path, encoder):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), encoder)
        .documents()
        .collect()
        == []
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 1000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    rng = Random(4)
    # 256 and 257 contain the end ID's byte at an offset that is not aligned to a token boundary.
    files = {
        "mixed.bin": rng.choices([1, 256, 257, 0], weights=[1, 3, 3, 3], k=300) + [1],
        "one long.bin": [5] * 200 + [1],
        "open.bin": [1, 1, 5, 1] + [5] * 20,
        "never ends.bin": [5] * 14,
        "empty.bin": [],
    }
    expected = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, dtype).tobytes() + b"\x01" * (name == "open.bin")
        )
        end_offsets = [
            i + 1 for i, token in enumerate(ids) if token == 1 or i == len(ids) - 1
        ]
        spans = enumerate(zip([0, *end_offsets], end_offsets))
        expected += [
            (f"file:{tmp_path}/{name}", n, start, end - start, ids[end - 1] == 1)
            for n, (start, end) in spans
        ]

    files_df = list_token_files(spark, str(tmp_path))
    dirty_df = files_df.union(files_df).union(
        spark.createDataFrame([(None, 4), ("x", None)], files_df.schema.simpleString())
    )
    assert collect_sorted_rows(
        count_tokens(dirty_df.selectExpr("*", "0 AS block"), 1, dtype, block_tokens)
    ) == sorted(expected)


def test_empty_directory_yields_no_documents(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), 1).collect() == []
