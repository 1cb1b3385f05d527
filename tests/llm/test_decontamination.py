"""Tests for spaced-seed decontamination against a brute-force comparison of all window pairs."""

import re
from random import Random

import pytest

from matchlake.llm import decontamination
from matchlake.llm.decontamination import (
    OverlapRule,
    build_contamination_report,
    drop_contaminated,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    replace_words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_report(doc_id: int | None, text: str | None, items: list[tuple]) -> tuple:
    doc_words = re.findall(r"[^\W_]+", (text or "").lower())
    overlaps = []
    for item_id, item_text in items:
        item_words = re.findall(r"[^\W_]+", (item_text or "").lower())
        window_size = min(13, len(item_words))
        for doc_start in range(
            len(doc_words) - window_size + 1 if window_size >= 7 else 0
        ):
            for item_start in range(len(item_words) - window_size + 1):
                mismatches = sum(
                    a != b
                    for a, b in zip(
                        doc_words[doc_start : doc_start + window_size],
                        item_words[item_start:],
                    )
                )
                if mismatches <= max(0, window_size - 11):
                    overlaps.append(
                        (item_id, doc_start, doc_start + window_size, mismatches)
                    )
    if not overlaps:
        return doc_id, False, 0, None, None, None, None
    ids, starts, ends, mismatch_counts = zip(*overlaps)
    return (
        doc_id,
        True,
        len(set(ids)),
        min(ids),
        min(starts),
        max(ends),
        min(mismatch_counts),
    )


@pytest.mark.parametrize(
    "broadcasts, all_crowded", [("10m", False), ("-1", False), ("-1", True)]
)
def test_report_matches_brute_force(
    spark, configure, monkeypatch, broadcasts, all_crowded
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    if all_crowded:
        monkeypatch.setattr(decontamination, "CROWDED_SEED", 0)
    rng = Random(1)
    items = [
        (i, random_text(rng, num_words))
        for i, num_words in enumerate([3, 6, 7, 10, 12, 13, 13, 14, 30])
    ]
    rows = list(EDGE_CASE_ROWS)
    for i in range(150):
        passage = replace_words(
            rng.choice(items)[1], *rng.sample(range(16), rng.randrange(5))
        )
        passage = passage.upper().replace(" ", ",\n") if i % 5 == 0 else passage
        rows.append(
            (
                i,
                f"{random_text(rng, rng.randrange(4))} {passage} {random_text(rng, rng.randrange(4))}",
            )
        )
    rows += [
        (None, f"{items[5][1]} {items[8][1]}"),
        *[(500, items[6][1])] * 2,
        (500, "a clean text under that id"),
    ]
    items += [(20, None), (21, ""), items[8]]

    expected = [reference_report(*row, items) for row in rows]
    assert {row[-1] for row in expected} == {None, 0, 1, 2}
    assert collect_sorted_rows(
        build_contamination_report(
            documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
        )
    ) == sort_rows(expected)


def test_shared_template_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    rng = Random(3)
    original_verified = decontamination._verified
    pair_counts = []

    def count_and_verify(candidates_df, rule):
        pair_counts.append(candidates_df.count())
        return original_verified(candidates_df, rule)

    monkeypatch.setattr(decontamination, "_verified", count_and_verify)
    prefixes = ["which of the following statements is true about", random_text(rng, 11)]
    items = [(i, f"{prefixes[i % 2]} {random_text(rng, 6)}") for i in range(400)]
    rows = [
        (i, f"{random_text(rng, 2)} {prefixes[i % 2]} {random_text(rng, 5)}")
        for i in range(40)
    ]
    rows += [
        (100 + i, replace_words(items[7 * i][1], *range(i % 4))) for i in range(12)
    ]

    expected = [reference_report(*row, items) for row in rows]
    assert {row[-1] for row in expected} == {None, 0, 1, 2}
    assert collect_sorted_rows(
        build_contamination_report(
            documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
        )
    ) == sort_rows(expected)
    assert pair_counts[0] < 10 * len(rows)


def test_counts_and_identifies_all_items_sharing_a_passage(spark):
    rng = Random(4)
    common = random_text(rng, 20)
    rare = random_text(rng, 14)
    items = [(i, f"{common} {random_text(rng, 14)}") for i in range(40)]
    items += [(50, rare), (51, rare), (52, replace_words(rare, 5))]
    rows = [
        (1, common),
        (2, rare),
        (3, f"{items[7][1]} {rare}"),
        (4, random_text(rng, 30)),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = documents(spark, items, ITEM_SCHEMA)
    assert collect_sorted_rows(
        build_contamination_report(docs_df, benchmark_df), "doc_id", "n_items"
    ) == [(1, 40), (2, 3), (3, 43), (4, 0)]

    matches_df, members_df = decontamination.find_leaked_items(docs_df, benchmark_df)
    expected_pairs = {
        (row[0], item[0])
        for row in rows
        for item in items
        if reference_report(*row, [item])[1]
    }
    assert (
        set(
            collect_sorted_rows(
                matches_df.join(members_df, "class_id"), "doc_id", "item_id"
            )
        )
        == expected_pairs
    )


def test_drops_long_document_with_trailing_contamination_and_keeps_clean_rows(spark):
    rng = Random(2)
    item_text = random_text(rng, 20)
    long_text = random_text(rng, 200_000)
    clean_rows = [*EDGE_CASE_ROWS, (1, long_text)]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (2, f"{long_text} {replace_words(item_text, 4, 9, 14, 19)}"),
            (9005, item_text),
        ],
    )
    result_df = drop_contaminated(
        docs_df, documents(spark, [(None, item_text)], ITEM_SCHEMA)
    )
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(clean_rows)


def test_handles_empty_tables(spark):
    empty_benchmark_df = documents(spark, [], ITEM_SCHEMA)
    assert collect_sorted_rows(
        build_contamination_report(documents(spark, [(1, "a b")]), empty_benchmark_df),
        "contaminated",
    ) == [(False,)]
    assert (
        build_contamination_report(documents(spark, []), empty_benchmark_df).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    OverlapRule(masks=("11010011",))
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("11111",))
