"""Fuzzy name matching by Jaro-Winkler similarity, without scoring every pair.

An initial set of candidates is scored first: those that equal or contain a name, or share a rare
substring with it. The best score sets a similarity threshold. A lossless filter then finds the other
candidates that could still reach it, so the initial set affects performance but not the result. All
pairs come from equi-joins on blocking keys, and each task emits only its best pair per name.

A low threshold prunes few pairs, so such names are first searched with a threshold halfway to 1. The
best match from that pass sets the threshold for a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.numbers import round_for_comparison
from matchlake.functions.similarity import jaro_winkler
from matchlake.operators import blocking
from matchlake.operators.joins import lookup_join, union_all
from matchlake.operators.latest import top_per_key
from matchlake.operators.prefix_filter import able_to_reach_bar
from matchlake.operators.skew import repartition_across_cores
from matchlake.sources.scratch import materialize, materialize_measured

# Confidence scores for an exact match and a substring match.
EQUAL_CONFIDENCE, CONTAINED_CONFIDENCE = 100, 95

# Similarity thresholds this high leave so few pairs that a stricter first pass is not worthwhile.
SELECTIVE_THRESHOLD = 0.89


def find_best_matches(
    names_df: DataFrame,
    candidates_df: DataFrame,
    containment: bool,
    exact_from: int = 0,
) -> DataFrame:
    """Return the best `match` among the candidate names, and its `confidence`, for each distinct `name`.

    Matching is case-insensitive. Confidence is the similarity from 0 to 100; with `containment`, it is 100
    for names that are equal after trimming, and 95 where one contains the other. Ties go to the higher
    similarity, then to the candidate that sorts first. The result is empty if there are no candidates.

    A name whose best confidence is below `exact_from` may get a suboptimal match. Such names account for
    most of the cost, because a low threshold prunes few pairs.
    """
    names_df = materialize(
        names_df.dropna().distinct().withColumn("left", F.lower("name"))
    )
    normalized_df = (
        candidates_df.dropna()
        .groupBy(F.lower("name").alias("right"))
        .agg(F.min("name").alias("match"))
    )
    distinct_candidates_df, metrics = materialize_measured(
        repartition_across_cores(normalized_df, "right"), smallest=F.min("match")
    )
    if metrics["smallest"] is None:
        names_df = names_df.limit(0)

    initial_pairs_df = _generate_candidate_pairs(
        names_df.select("left").distinct(),
        distinct_candidates_df,
        metrics["smallest"],
        containment,
    )
    initial_matches_df = materialize(
        _select_best_match(_score_pairs(initial_pairs_df, containment))
    )
    tie_threshold = _similarity_threshold(exact_from)
    first_pass_threshold = F.when(
        tie_threshold < SELECTIVE_THRESHOLD, (1 + tie_threshold) / 2
    ).otherwise(tie_threshold)
    first_pass_df = initial_matches_df.where(F.col("left") != F.col("right")).select(
        "left", tie_threshold.alias("to_tie"), first_pass_threshold.alias("bar")
    )
    best_matches_df = materialize(
        _refine_best_matches(
            initial_matches_df, first_pass_df, distinct_candidates_df, containment
        )
    )
    unresolved_df = best_matches_df.join(first_pass_df, "left").where(
        tie_threshold < F.col("bar")
    )
    if not unresolved_df.isEmpty():
        second_pass_df = unresolved_df.select(
            "left", tie_threshold.alias("to_tie"), tie_threshold.alias("bar")
        )
        best_matches_df = materialize(
            _refine_best_matches(
                best_matches_df, second_pass_df, distinct_candidates_df, containment
            )
        )
    return lookup_join(names_df, best_matches_df, ["left"]).select(
        "name", "match", "confidence"
    )


def _refine_best_matches(
    best_matches_df: DataFrame,
    thresholds_df: DataFrame,
    candidates_df: DataFrame,
    containment: bool,
) -> DataFrame:
    """Return the best of each name's current match and all candidates that could reach its threshold (`bar`)."""
    scored_df = _score_pairs(
        able_to_reach_bar(thresholds_df, candidates_df), containment
    ).where(F.col("similarity") >= F.col("to_tie"))
    return _select_best_match(
        best_matches_df.unionByName(scored_df.drop("bar", "to_tie"))
    )


def _generate_candidate_pairs(
    names_df: DataFrame,
    candidates_df: DataFrame,
    min_candidate: str | None,
    containment: bool,
) -> DataFrame:
    unmatched_df = names_df.join(
        candidates_df, F.col("left") == F.col("right"), "left_anti"
    )
    # If every candidate scores 0, the tie goes to the one that sorts first.
    fallback = F.lit(min_candidate).cast("string")
    pair_dfs = [
        names_df.join(candidates_df, F.trim("left") == F.trim("right")),
        blocking.sharing_rare_piece(unmatched_df, candidates_df),
        unmatched_df.withColumns({"right": F.lower(fallback), "match": fallback}),
    ]
    if containment:
        pair_dfs.append(blocking.one_inside_other(unmatched_df, candidates_df))
    return union_all(pair_dfs)


def _score_pairs(pairs_df: DataFrame, containment: bool) -> DataFrame:
    left, right = F.col("left"), F.col("right")
    confidence = F.round(F.round(100 * F.col("similarity"), 6)).cast("int")
    if containment:
        confidence = (
            F.when(F.trim(left) == F.trim(right), EQUAL_CONFIDENCE)
            .when(left.contains(right) | right.contains(left), CONTAINED_CONFIDENCE)
            .otherwise(confidence)
        )
    # Wrapping the score in explode stops the optimizer from recomputing it for a downstream filter.
    similarity = F.explode(F.array(jaro_winkler(left, right)))
    return pairs_df.withColumn("similarity", similarity).withColumn(
        "confidence", confidence
    )


def _select_best_match(scored_df: DataFrame) -> DataFrame:
    return top_per_key(
        scored_df,
        ["left"],
        [
            F.desc("confidence"),
            round_for_comparison(F.col("similarity")).desc(),
            "match",
        ],
    )


def _similarity_threshold(exact_from: int) -> Column:
    """Return the minimum similarity that could tie the best match and reach `exact_from`, minus a small tolerance."""
    lower_bound, upper_bound = (
        (F.col("confidence") + offset) / 100 for offset in (-0.5, 0.5)
    )
    tie_threshold = F.least(F.greatest("similarity", lower_bound), upper_bound)
    return F.greatest(tie_threshold, F.lit((exact_from - 0.5) / 100)) - 1e-7
