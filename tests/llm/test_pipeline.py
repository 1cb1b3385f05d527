"""End-to-end pipeline tests on a corpus with one injected defect per filter."""

from collections import Counter
from itertools import accumulate
from random import Random

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    inject_toxic_words,
    random_text,
    replace_words,
)


def write_tables(spark, folder, rows, labels, benchmark_items) -> str:
    documents(spark, rows, "doc_id bigint, text string, source string").write.parquet(
        f"{folder}/documents.parquet"
    )
    documents(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    documents(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    benchmark_text = random_text(rng, 30)
    clean = [
        (doc_id, random_text(rng, 100), "a" if doc_id < 50 else None)
        for doc_id in range(200)
    ]
    toxic = [
        (doc_id, inject_toxic_words(rng, random_text(rng, 100)), "a")
        for doc_id in range(200, 250)
    ]
    contaminated_text = (
        f"{random_text(rng, 70)} {replace_words(benchmark_text, 10, 20)}"
    )
    injected = [
        (300, clean[7][1].upper(), "a"),
        (301, contaminated_text, "a"),
        (302, None, None),
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(20, 240)]
    folder = write_tables(
        spark,
        tmp_path,
        [*clean, clean[3], *toxic, *injected],
        labels,
        [(1, benchmark_text)],
    )

    stored = sorted(
        corpus_pipeline.run(spark, folder, str(tmp_path / "tokens")).collect()
    )
    copy_counts = Counter(row.doc_id for row in stored)
    assert copy_counts.keys() == set(range(200))
    # Of 30,000 words, source a contributes its 5,000 twice and the null source fills the remainder.
    assert [copy_counts[doc_id] for doc_id in range(50)] == [2] * 50
    assert Counter(copy_counts[doc_id] for doc_id in range(50, 200)) == {1: 100, 2: 50}
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]
    assert list((tmp_path / "tokens").glob("*.arrows"))

    schedule = sorted(
        spark.read.parquet(str(tmp_path / "tokens" / "schedule")).collect()
    )
    first_chunks = [chunk for chunk in schedule if chunk.doc_offset == 0]
    assert sorted(
        (chunk.doc_id, chunk.start, chunk.n_tokens) for chunk in first_chunks
    ) == [row[:3] for row in stored]
    assert sum(chunk.tokens for chunk in schedule) == 30_000
    # Sources must be interleaved: in ID order, source a would fill the entire first third.
    assert all(
        20 <= sum(chunk.source == "a" for chunk in first_chunks[i : i + 100]) <= 47
        for i in (0, 100, 200)
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (*row, None) for row in [*EDGE_CASE_ROWS, (1, random_text(Random(2), 40_000))]
    ]
    docs = documents(spark, rows, "doc_id bigint, text string, source string")
    folder = write_tables(
        spark, tmp_path, [], [(None, 1), (1, None)], [(1, None), (None, "")]
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, folder)
        assert result_df.columns == docs.columns or name == "token_output"
        ids_by_stage[name] = Counter(
            row.doc_id for row in result_df.select("doc_id").collect()
        )

    all_ids = Counter(row[0] for row in rows)
    assert (
        ids_by_stage["toxicity"]
        == ids_by_stage["decontamination"]
        == ids_by_stage["token_output"]
        == all_ids
    )
    assert ids_by_stage["near_duplicates"] == all_ids - Counter([9002, 9003, 9004])
    non_blank_ids = all_ids - Counter([9001, 9002, 9003])
    assert non_blank_ids <= ids_by_stage["mixing"] <= non_blank_ids + non_blank_ids


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
