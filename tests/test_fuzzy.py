"""Test fuzzy name matching against brute-force pairwise scoring. All names are synthetic."""

import math
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from matchlake.operators.fuzzy import _score_pairs, find_best_matches
from matchlake.operators.prefix_filter import able_to_reach_bar, find_block_matches
from matchlake.statements import statement
from tests.comparison import collect_sorted_rows

EDGE_CASE_NAMES = [
    "",
    " ",
    "a",
    "ab",
    "Köln",
    "KÖLN ",
    "東京",
    "𝔸sh",
    "ab" * 90,
    "ab" * 89 + "ac",
    "zzzz",
]


def reference_similarity(a: str, b: str) -> float:
    match_window = max(max(len(a), len(b)) // 2 - 1, 0)
    matched: list[int] = []
    for i, char in enumerate(a):
        matched += [
            j
            for j in range(len(b))
            if abs(i - j) <= match_window and b[j] == char and j not in matched
        ][:1]
    if not matched:
        return 0.0
    num_matches = len(matched)
    transpositions = sum(b[j] != b[k] for j, k in zip(matched, sorted(matched))) // 2
    jaro = (
        num_matches / len(a)
        + num_matches / len(b)
        + (num_matches - transpositions) / num_matches
    ) / 3
    prefix_length = sum(a[:n] == b[:n] for n in range(1, min(len(a), len(b), 4) + 1))
    return jaro + prefix_length * 0.1 * (1 - jaro) if jaro > 0.7 else jaro


def reference_score(name: str, candidate: str, containment: bool) -> tuple[int, float]:
    a, b = name.lower(), candidate.lower()
    similarity = reference_similarity(a, b)
    confidence = math.floor(round(100 * similarity, 6) + 0.5)
    if containment and (a in b or b in a):
        confidence = 95
    if containment and a.strip(" ") == b.strip(" "):
        confidence = 100
    return confidence, round(similarity, 9)


def reference_best_match(
    name: str, candidates: set[str], containment: bool
) -> tuple[str, str, int]:
    best = max(
        sorted(candidates),
        key=lambda candidate: reference_score(name, candidate, containment),
    )
    return name, best, reference_score(name, best, containment)[0]


def random_names(seed: int, count: int) -> set[str]:
    rng = Random(seed)
    return {
        "".join(rng.choices("aabcdeEfghé 1", k=rng.randint(3, 14)))
        for _ in range(count)
    }


def generate_club_names(count: int) -> tuple[list[str], list[str]]:
    """Return official names, about a third sharing their first word, and a misspelling of every tenth name."""
    rng = Random(count)
    syllables = [
        first + second
        for first in "bdfghklmnprstvw"
        for second in ("a", "e", "i", "o", "u", "an", "er")
    ]
    towns = {"".join(rng.choices(syllables, k=4)) for _ in range(count)}
    official = [
        rng.choice(["sporting {}", "{} united", "{}"]).format(town)
        for town in sorted(towns)
    ]
    typo_positions = [rng.randrange(len(name)) for name in official]
    return official, [
        f"{name[:pos]}x{name[pos + 1 :]}"
        for name, pos in zip(official[::10], typo_positions[::10])
    ]


def generate_similar_club_names(count: int) -> tuple[list[str], list[str]]:
    """Return official names from a small vocabulary, and 200 variants with a letter dropped, swapped or replaced."""
    rng = Random(count)
    parts = [
        "real sporting racing union dynamo inter atletico olympic lokomotiv academica",
        "north south east west upper lower old new great little",
        "ash birch elm oak stone mill brook fair green red black white",
        "ford ton bury field ham wick mouth bridge dale port",
        "united city town rovers rangers athletic albion county wanderers fc",
    ]
    official = rng.sample(
        ["{} {} {}{} {}".format(*name) for name in product(*map(str.split, parts))],
        count,
    )
    misspelt = []
    for name in official[:200]:
        pos = rng.randrange(len(name) - 1)
        first, second = name[pos : pos + 2]
        typo = rng.choice([second, second + first, rng.choice("aeinorst") + second])
        misspelt.append(name[:pos] + typo + name[pos + 2 :])
    return official, misspelt


def frame(spark, names, column="name"):
    return spark.createDataFrame([(name,) for name in names], f"{column} string")


@pytest.mark.parametrize("containment, block_rows", [(True, 7), (False, 1000)])
def test_best_match_equals_brute_force(spark, monkeypatch, containment, block_rows):
    monkeypatch.setattr("matchlake.operators.prefix_filter.BLOCK_ROWS", block_rows)
    names = {*random_names(2, 80), *EDGE_CASE_NAMES[::2], "KÖLN ", "東"}
    candidates = {
        *random_names(3, 60),
        *EDGE_CASE_NAMES[3::2],
        "köln",
        "Köln",
        "東京都",
    }
    actual_df = find_best_matches(
        frame(spark, [*names, None]), frame(spark, [*candidates, None]), containment
    )
    assert collect_sorted_rows(actual_df) == sorted(
        reference_best_match(name, candidates, containment) for name in names
    )


def test_returns_no_rows_without_candidates(spark):
    assert find_best_matches(
        frame(spark, ["Ash"]), frame(spark, [None]), containment=True
    ).isEmpty()


def test_high_threshold_prunes_pairs_without_false_negatives(spark):
    names = random_names(4, 100)
    candidates = random_names(5, 400)
    names_df = frame(spark, names, "left").withColumn("bar", F.lit(0.9))
    pairs = collect_sorted_rows(
        able_to_reach_bar(names_df, frame(spark, candidates, "right")), "left", "right"
    )
    assert {
        (a, b) for a in names for b in candidates if reference_similarity(a, b) >= 0.9
    } <= set(pairs)
    assert len(pairs) < 0.02 * len(names) * len(candidates)


@pytest.mark.parametrize("bar, share", [(0.95, 0.25), (0.3, 1.0)])
def test_exact_search_joins_fewer_rows_than_cross_join(spark, bar, share):
    official, misspelt = generate_club_names(2000)
    joined_df = find_block_matches(
        frame(spark, misspelt, "left").withColumn("bar", F.lit(bar)),
        frame(spark, official, "right"),
    )
    assert joined_df.count() <= share * len(official) * len(misspelt)


def test_probe_replication_is_limited_to_salt_count_of_largest_block(
    spark, monkeypatch
):
    def fake_salted_join(probes_df, index_df, join_keys, num_salts):
        salt_counts.append(spark.range(1).select(num_salts).first()[0])
        return probes_df.join(index_df, join_keys)

    salt_counts = []
    candidates = [letter * length for letter in "abc" for length in range(1, 11)]
    monkeypatch.setattr("matchlake.operators.prefix_filter.BLOCK_ROWS", 2)
    monkeypatch.setattr(
        "matchlake.operators.prefix_filter.salted_join", fake_salted_join
    )
    find_block_matches(
        frame(spark, ["abc"], "left").withColumn("bar", F.lit(0.5)),
        frame(spark, candidates, "right"),
    )
    assert salt_counts == [2]


def test_candidate_pairs_are_scored_once(spark):
    pairs_df = spark.createDataFrame(
        [("martha", "marhta"), ("dwayne", "duane")], ["left", "right"]
    )
    scored_df = _score_pairs(pairs_df, containment=True).where(
        F.col("similarity") >= 0.9
    )
    assert (
        scored_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert collect_sorted_rows(scored_df, "left", "confidence") == [("martha", 96)]
