"""Lossless prefix filtering for Jaro-Winkler joins (Chaudhuri, Ganti and Kaushik, 2006).

With m matching characters, the Jaro similarity is at most (m/|left| + m/|right| + 1) / 3. In turn, m is
at most the number of tokens the two strings share, where a token is the n-th occurrence of a character.

Each block holds strings of one length. For each length, the similarity threshold determines how many
matches a left string needs without a prefix bonus, and therefore how many of its rarest tokens must be
probed. It also determines how long a common prefix must be to offset the length difference. Blocking on
those tokens and that prefix gives no false negatives. If the threshold is so low that the tokens would
match half of all strings, the left string is instead compared once with every string of that length.
Within a block, the upper bound is evaluated using bitsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.similarity import MAX_PREFIX, PREFIX_WEIGHT
from matchlake.operators.joins import lookup_join, salted_join
from matchlake.operators.skew import repartition_across_cores, get_shuffle_task_count
from matchlake.sources.scratch import materialize

# Each probe is compared with every string in its block, so blocks are salted into buckets of about this size.
BLOCK_ROWS = 5_000

# Code points are bucketed into classes, which can only overestimate the overlap of two strings. With 32
# classes, a to z and the space do not collide, and two 64-bit words hold four occurrences of each.
_CLASSES = 32
_BITSET_WORDS = (0, 1)
_HEAD_BITS = 15


def able_to_reach_bar(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """Return a superset of the (`left`, `right`) pairs whose similarity is positive and meets the threshold `bar`."""
    prefix_xor = F.col("left_head").bitwiseXOR(F.col("right_head"))
    prefix_length = sum(
        (prefix_xor < 1 << position * _HEAD_BITS).cast("int")
        for position in range(MAX_PREFIX)
    )
    max_matches = _count_shared_bits("left_bits") + F.least("left_spill", "right_spill")
    max_jaro = (
        max_matches / F.col("left_size") + max_matches / F.col("right_size") + 1
    ) / 3
    # Deduplicate pairs across blocks: keep the prefix block, or else the block of the rarest shared token.
    is_canonical_block = (F.col("key") < 0) | (
        (prefix_length == 0) & (_count_shared_bits("rarer_bits") == 0)
    )
    # This integer check is implied by the bound, is much cheaper, and prunes nearly all pairs.
    passes_prefilter = (max_matches >= F.col("needed")) | (
        prefix_xor < 1 << (MAX_PREFIX - 1) * _HEAD_BITS
    )
    candidates_df = find_block_matches(wanted, offered).where(
        passes_prefilter
        & is_canonical_block
        & (_apply_prefix_bonus(max_jaro, prefix_length) >= F.col("bar"))
    )
    return candidates_df.select(*wanted.columns, *offered.columns)


def find_block_matches(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """Return the comparisons the filter evaluates: one row per `wanted`/`offered` pair and shared block."""
    right_df = materialize(_with_profile(offered, "right"))
    counts_by_length = dict(right_df.groupBy("right_size").count().collect())
    prefix_keys = F.array(
        *(_prefix_key("right", F.lit(length)) for length in range(MAX_PREFIX + 1))
    )
    index_df = right_df.withColumn(
        "key", F.explode(F.concat("right_tokens", prefix_keys))
    ).drop("right_tokens")

    left_size = F.col("left_size")
    right_size = F.col("right_size")
    token_rank = F.col("place")
    max_jaro = (
        2 + F.least(left_size, right_size) / F.greatest(left_size, right_size)
    ) / 3
    min_prefix_length = F.coalesce(
        *(
            F.when(_apply_prefix_bonus(max_jaro, n) >= F.col("bar"), n)
            for n in range(MAX_PREFIX + 1)
        )
    )
    min_matches = F.greatest(
        F.ceil((3 * F.col("bar") - 1) / (1 / left_size + 1 / right_size) - 1e-9),
        F.lit(1),
    )
    num_probe_tokens = F.when(
        min_prefix_length == 0, left_size - min_matches + 1
    ).otherwise(0)
    use_full_scan = num_probe_tokens > F.col("selective")
    blocking_keys = F.array(
        F.when(~use_full_scan & (token_rank <= num_probe_tokens), F.col("key")),
        F.when(
            token_rank == 1,
            _prefix_key(
                "left",
                F.when(use_full_scan, 0).otherwise(
                    F.greatest(min_prefix_length, F.lit(1))
                ),
            ),
        ),
    )
    probes_df = (
        _rank_tokens_by_rarity(
            _with_profile(wanted, "left"), index_df, sum(counts_by_length.values())
        )
        .withColumn(
            "right_size", F.explode(F.lit(sorted(counts_by_length)).cast("array<int>"))
        )
        .where(min_prefix_length.isNotNull())
        .withColumn("key", F.explode(blocking_keys))
        .dropna(subset=["key"])
        .withColumn("needed", min_matches)
    )
    # Every probe is replicated per salt bucket, and a block holds at most all the strings of one length.
    num_salts = min(
        max(counts_by_length.values(), default=0) // BLOCK_ROWS + 1,
        get_shuffle_task_count(offered.sparkSession),
    )
    return salted_join(probes_df, index_df, ["key", "right_size"], F.lit(num_salts))


def _rank_tokens_by_rarity(
    left_df: DataFrame, index_df: DataFrame, num_strings: int
) -> DataFrame:
    """Return one row per string and token, with its rarity rank (`place`), bitset of rarer tokens and `selective` token count."""
    frequencies_df = index_df.groupBy("key").agg(F.count("*").alias("holders"))
    rarity_window = Window.partitionBy("left").orderBy("holders", "key")
    preceding_window = rarity_window.rowsBetween(Window.unboundedPreceding, -1)
    token = F.col("key").cast("int")
    rarer_bits = {
        f"rarer_bits_{word}": F.bit_or(_token_bitmask(token, word)).over(
            preceding_window
        )
        for word in _BITSET_WORDS
    }
    cumulative_frequency = F.sum("holders").over(rarity_window)
    tokens_df = left_df.withColumn("key", F.explode_outer("left_tokens")).drop(
        "left_tokens"
    )
    return (
        repartition_across_cores(
            lookup_join(tokens_df, frequencies_df, ["key"]), "left"
        )
        .fillna(0, ["holders"])
        .withColumns(
            {
                "place": F.row_number().over(rarity_window),
                "reached": cumulative_frequency,
                **rarer_bits,
            }
        )
        .fillna(0, list(rarer_bits))
        .withColumn(
            "selective",
            F.count_if(2 * F.col("reached") < num_strings).over(
                Window.partitionBy("left")
            ),
        )
    )


def _apply_prefix_bonus(jaro: Column, prefix_length: Column | int) -> Column:
    return jaro + prefix_length * PREFIX_WEIGHT * (1 - jaro)


def _with_profile(df: DataFrame, side: str) -> DataFrame:
    """Add each string's tokens, length, packed prefix, token bitset and count of tokens that overflow the bitset."""
    codes = F.col("codes")
    tokens = F.col(f"{side}_tokens")
    zero = F.lit(0).cast("bigint")

    def tokenize_class(char_class: Column) -> Column:
        return F.transform(
            F.filter(codes, lambda code: code % _CLASSES == char_class),
            lambda _, n: n * _CLASSES + char_class,
        )

    def build_bitset(word: int) -> Column:
        return F.aggregate(
            tokens, zero, lambda acc, token: acc.bitwiseOR(_token_bitmask(token, word))
        )

    packed_prefix = zero
    for position in range(MAX_PREFIX):
        packed_prefix = F.shiftleft(packed_prefix, _HEAD_BITS) + F.coalesce(
            F.get(codes, position), F.lit(0)
        ) % (1 << _HEAD_BITS)
    profile = {
        f"{side}_size": F.size(codes),
        f"{side}_head": packed_prefix,
        **{f"{side}_bits_{word}": build_bitset(word) for word in _BITSET_WORDS},
        f"{side}_spill": F.size(
            F.filter(tokens, lambda token: token >= 64 * len(_BITSET_WORDS))
        ),
    }
    return (
        df.where(F.col(side) != "")
        .withColumn(
            "codes",
            F.transform(
                F.regexp_extract_all(side, F.lit("(?s)."), 0), lambda c: F.ascii(c)
            ),
        )
        .withColumn(
            f"{side}_tokens",
            F.flatten(
                F.transform(F.sequence(F.lit(0), F.lit(_CLASSES - 1)), tokenize_class)
            ),
        )
        .withColumns(profile)
        .drop("codes")
    )


def _prefix_key(side: str, length: Column) -> Column:
    """Encode the first `length` characters as a blocking key, negative to avoid colliding with token keys."""
    prefix = F.call_function(
        "shiftright", F.col(f"{side}_head"), (MAX_PREFIX - length) * _HEAD_BITS
    )
    return -1 - length - prefix * (MAX_PREFIX + 1)


def _token_bitmask(token: Column, word: int) -> Column:
    """Return the token's mask within the given bitset word, or 0 if it belongs to another word."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), token)
    return F.when(F.shiftright(token, 6) == word, bit).otherwise(0)


def _count_shared_bits(bitset_name: str) -> Column:
    return sum(
        F.bit_count(
            F.col(f"{bitset_name}_{word}").bitwiseAND(F.col(f"right_bits_{word}"))
        )
        for word in _BITSET_WORDS
    )
