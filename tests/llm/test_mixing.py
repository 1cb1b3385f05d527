"""Tests for source mixing, checked against hand-calculated targets."""

from collections import Counter, defaultdict
from random import Random

import pytest

from matchlake.llm.mixing import assign_cyclic_weights, mix_sources
from matchlake.llm.queries import store_and_verify, build_training_mix
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import documents

SCHEMA = "doc_id bigint, text string, source string"


def generate_corpus(rng: Random, **word_counts: int) -> list[tuple]:
    """Generate documents of up to 40 words that add up to each source's word count."""
    rows = []
    for source, remaining in word_counts.items():
        while remaining:
            remaining -= (size := min(remaining, rng.randint(1, 40)))
            rows.append((len(rows), "word\t" * size, source))
    return rows


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", source) for source in ("b", None, "a", "B", "é", "a")], SCHEMA
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    edge_cases = [
        (None, "x " * 3000, None),
        *[(9000, "y " * 10, None)] * 2,
        (9001, None, "a"),
        (9002, " \n", "d"),
    ]
    rows = [*generate_corpus(Random(1), a=500, b=2480, c=9000), *edge_cases]
    # Of 22,500 words, a (weight 5) is capped at 1,000, d (5) at 0, b (2) at 4,960 and null (2) at 6,040.
    # The remainder goes to c (1).
    targets = {"a": 1000, "b": 4960, "c": 10_500, "d": 0, None: 6040}
    docs = documents(spark, rows, SCHEMA)
    mix = build_training_mix(docs)
    usage = mix.usage().collect()

    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (r[0], len((r[1] or "").split())) for r in rows
    )
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert {
        source: sum(row.taken for row in usage if row.source == source)
        for source in targets
    } == targets
    assert all(row.size <= row.taken <= 2 * row.size for row in usage)
    assert Counter(
        build_training_mix(docs.repartition(5)).usage().collect()
    ) == Counter(usage)

    mixed_df = mix.documents()
    assert mixed_df.dtypes == docs.dtypes
    expected = [
        row.doc_id
        for row in usage
        if row.size
        for _ in range(int(row.taken / row.size + 0.5))
    ]
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(expected)


def test_schedule_has_equal_sized_blocks_and_every_prefix_matches_target_shares(spark):
    rows = generate_corpus(Random(2), a=12_000, b=4000, c=3000, unlisted=1000)
    weight_rows = [("a", 3), ("a", 3), ("b", 3), ("c", 1), ("absent", 9), (None, None)]
    weights = spark.createDataFrame(weight_rows, "source string, weight int")
    chunks = (
        mix_sources(
            documents(spark, rows, SCHEMA), weights, volume=0.5, block_tokens=20
        )
        .schedule()
        .collect()
    )

    slots = defaultdict(list)
    for chunk in sorted(chunks):
        slots[chunk.slot, chunk.source] += range(
            chunk.slot_offset, chunk.slot_offset + chunk.tokens
        )
    assert len(slots) == len({slot for slot, _ in slots}) == 500
    assert all(offsets == list(range(20)) for offsets in slots.values())

    slot_counts = Counter()
    for count, (_, source) in enumerate(slots, 1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - share * count) < 3
            for name, share in {"a": 0.6, "b": 0.3, "c": 0.1}.items()
        )
    word_positions = [
        (chunk.doc_id, chunk.doc_offset + i)
        for chunk in sorted(chunks)
        for i in range(chunk.tokens)
    ]
    assert len(set(word_positions)) == len(word_positions)
    source_c_ids = [chunk.doc_id for chunk in sorted(chunks) if chunk.source == "c"]
    assert source_c_ids != sorted(source_c_ids)


def test_handles_empty_table_and_null_text(spark):
    assert build_training_mix(documents(spark, [], SCHEMA)).usage().collect() == []
    usage = build_training_mix(documents(spark, [(1, None, None)], SCHEMA)).usage()
    assert collect_sorted_rows(
        usage, "doc_id", "size", "source_size", "target", "taken"
    ) == [(1, 0, 0, 0.0, 0)]


def test_stored_schedule_distinguishes_rows_with_null_or_duplicate_ids(spark, tmp_path):
    rows = [
        (doc_id, "word " * 10 * size, "a")
        for size, doc_id in enumerate([None, None, 1, 1, 2], 1)
    ]
    docs = documents(spark, [*rows, rows[-1]], SCHEMA)
    mix = mix_sources(
        docs, assign_cyclic_weights(docs, [1]), volume=1.02, block_tokens=16
    )
    stored_df = store_and_verify(mix.documents(), str(tmp_path / "tokens"))
    word_counts = Counter()
    for chunk in mix.stored_schedule(stored_df).collect():
        word_counts[chunk.doc_id, chunk.start, chunk.n_tokens] += chunk.tokens
    assert word_counts.keys() == set(
        collect_sorted_rows(stored_df, "doc_id", "start", "n_tokens")
    )
    assert [
        word_counts[key] for key in sorted(word_counts, key=lambda key: key[2])
    ] == [10, 20, 30, 40, 50, 50]
