"""Vectorized per-batch operations for line deduplication: word-set sketching and candidate pair filtering."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    hash_uint64,
)
from matchlake.llm.documents import KEY_TYPE

# Bitmap size tiers, as (max distinct words per line, number of 64-bit lanes).
BITMAP_LANES = ((128, 2), (512, 8), (1 << 31, 32))

# Bucket id layout, from high to low bits: bitmap width in lanes, 31-bit word hash, slice number.
WIDTH_SHIFT, WORD_SHIFT = 55, 24

SKETCH_SCHEMA = (
    f"key {KEY_TYPE}, line_no int, set_low bigint, set_high bigint, size int, prefix array<int>, n_rare int, "
    "bitmaps array<binary>"
)
CANDIDATE_SCHEMA = "line bigint, partner bigint, distance bigint, cut_short boolean"

_PAIRS_PER_BATCH = 1 << 18
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. Lines are numbered consecutively across the batch."""

    hashes: np.ndarray
    lines: np.ndarray
    first_lines: np.ndarray


def hash_words(texts: pa.BinaryArray) -> HashedWords:
    """Return the 64-bit hash and line number of each word, and the first line number of each text."""
    text_list = texts.to_pylist()
    content = b"\n".join([b"", *text_list, b" " * 8])
    byte_values = np.frombuffer(content, np.uint8)
    is_whitespace = (byte_values == 32) | (byte_values - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read each word in 8-byte lanes and hash each lane with its distance from the end of the word.
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))

    def hash_lanes(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return hash_uint64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_lanes(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_lanes = (lengths[long_words] - 1) >> 3
    word_idx = np.repeat(long_words, extra_lanes)
    lane_offsets = 8 * concat_ranges(np.ones_like(extra_lanes), extra_lanes)
    np.add.at(
        hashes,
        word_idx,
        hash_lanes(starts[word_idx] + lane_offsets, lengths[word_idx] - lane_offsets),
    )

    newlines = np.flatnonzero(byte_values == 10)
    lines = np.repeat(
        np.arange(len(newlines) - 1), np.diff(np.searchsorted(starts, newlines))
    )
    return HashedWords(
        hashes,
        lines,
        np.searchsorted(
            newlines, lengths_to_offsets([len(text) + 1 for text in text_list])[:-1]
        ),
    )


def counter_index(hashes: np.ndarray, n_counters: int) -> np.ndarray:
    """Map each word hash to its index in a counter table. `n_counters` must be a power of two."""
    return (hashes >> np.uint64(11)).view(np.int64) & (n_counters - 1)


def frequency_level(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to a logarithmic scale that fits in one byte."""
    return (4 * np.log2(np.float32(1) + counts, dtype=np.float32)).astype(np.uint8)


def sketch_lines(
    batch: pa.RecordBatch,
    frequency_levels: np.ndarray,
    common_level: int,
    threshold: Fraction,
) -> list:
    """Compute the `SKETCH_SCHEMA` columns for every line with at least one word.

    `set_low` and `set_high` hash the line's word set. `prefix` holds enough of its rarest words that any
    similar line must share one. The first `n_rare` of them have a frequency level below `common_level`.
    """
    hashes, lines, first_lines = hash_words(batch["text"])
    word_levels = frequency_levels[counter_index(hashes, len(frequency_levels))]
    line_bits = np.uint64(max(1, int(lines.max(initial=0)).bit_length()))
    frequency_key = word_levels.astype(np.uint64) << np.uint64(
        56
    ) | hashes >> np.uint64(8)
    order = np.argsort(
        lines.astype(np.uint64) << (np.uint64(64) - line_bits)
        | frequency_key >> line_bits
    )
    hashes = hashes[order]
    is_line_start = run_start_mask(lines)
    is_distinct = is_line_start | run_start_mask(hashes)
    hashes = hashes[is_distinct]
    word_levels = word_levels[order[is_distinct]]
    lines = lines[is_line_start]
    starts = np.flatnonzero(is_line_start[is_distinct])
    sizes = np.diff(starts, append=len(hashes))

    min_match_sizes = _min_match_size(sizes, threshold)
    prefix_offsets = lengths_to_offsets(sizes - min_match_sizes + 1)
    prefix_idx = concat_ranges(starts, np.diff(prefix_offsets))
    text_idx = np.searchsorted(first_lines, lines, side="right") - 1
    return [
        batch["key"].take(text_idx),
        lines - first_lines[text_idx],
        np.add.reduceat(hashes, starts).view(np.int64),
        np.add.reduceat(hash_uint64(hashes), starts).view(np.int64),
        sizes,
        pa.ListArray.from_arrays(
            prefix_offsets, (hashes[prefix_idx] >> np.uint64(33)).astype(np.int32)
        ),
        np.add.reduceat(
            word_levels[prefix_idx] < common_level, prefix_offsets[:-1], dtype=np.int64
        ),
        _build_bitmaps(hashes, starts, sizes, min_match_sizes),
    ]


def candidate_pairs(
    entries: Iterator[pa.RecordBatch], threshold: Fraction, enough: float = math.inf
) -> Iterator[list]:
    """Pair each entry flagged `probes` with the earlier `indexed` lines in its bucket that pass all filters.

    `entries` must be sorted by `bucket`. A probe stops after `enough` candidates and is flagged
    `cut_short`, which keeps the cost of a large cluster of similar lines close to linear.
    """
    for table in _rebatch_by_bucket(entries):
        bucket_keys = np.cumsum(run_start_mask(table["bucket"].to_numpy())) << 32
        order = np.argsort(bucket_keys | table["size"].to_numpy())
        sizes, positions, line_ids = (
            table[name].to_numpy()[order].astype(np.int64)
            for name in ("size", "place", "line")
        )
        probes, indexed = (
            np.flatnonzero(table[name].to_numpy()[order])
            for name in ("probes", "indexed")
        )
        bitmaps = _to_lane_matrix(table["bitmap"].combine_chunks())[:, order]
        remaining = sizes - positions

        # Length filter, tightened by the probe's position: only its remaining words can be shared.
        max_match_sizes = (
            remaining
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - sizes
        )
        index_keys = (bucket_keys | sizes)[indexed]
        low = np.searchsorted(
            index_keys, (bucket_keys | _min_match_size(sizes, threshold))[probes]
        )
        high = np.searchsorted(
            index_keys, (bucket_keys | max_match_sizes)[probes], side="right"
        )

        stride = 8
        match_counts = np.zeros(len(line_ids), dtype=np.int64)
        while (is_active := low < high).any():
            probes = probes[is_active]
            low = low[is_active]
            high = high[is_active]
            for chunk in np.array_split(
                np.arange(len(probes)), len(probes) * stride // _PAIRS_PER_BATCH + 1
            ):
                counts = np.minimum(high[chunk] - low[chunk], stride)
                probe_idx, y = (
                    np.repeat(chunk, counts),
                    indexed[concat_ranges(low[chunk], counts)],
                )
                earlier = np.flatnonzero(
                    line_ids[y] < np.repeat(line_ids[probes[chunk]], counts)
                )
                probe_idx, y = probe_idx[earlier], y[earlier]
                x = probes[probe_idx]
                total_size = sizes[x] + sizes[y]
                min_overlap = -(
                    -total_size
                    * threshold.numerator
                    // (threshold.numerator + threshold.denominator)
                )
                # Positional filter on the indexed line, plus bitmap filter: each differing bit implies an unshared word.
                distance = sum(
                    np.bitwise_count(lane[x] ^ lane[y]).astype(np.int16)
                    for lane in bitmaps
                )
                passed = np.flatnonzero(
                    (remaining[y] >= min_overlap)
                    & (distance <= total_size - 2 * min_overlap)
                )
                probe_idx = probe_idx[passed]
                match_rank = (
                    match_counts[probes[probe_idx]]
                    + np.arange(len(probe_idx))
                    - np.searchsorted(probe_idx, probe_idx)
                    + 1
                )
                np.add.at(match_counts, probes[probe_idx], 1)
                high[probe_idx[match_rank >= enough]] = 0
                if len(passed := passed[match_rank <= enough]):
                    yield [
                        line_ids[x[passed]],
                        line_ids[y[passed]],
                        distance[passed],
                        match_rank[match_rank <= enough] == enough,
                    ]
            low = low + stride
            stride = min(4 * stride, _PAIRS_PER_BATCH)


def _min_match_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _build_bitmaps(
    hashes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    min_match_sizes: np.ndarray,
) -> pa.ListArray:
    """Build XOR bitmaps (each word flips one bit) in every width used by a line or a shorter potential match."""
    line_idx, bitmaps, prev_max_size = [], [], 0
    for max_size, n_lanes in BITMAP_LANES:
        tier_lines = np.flatnonzero(
            (sizes > prev_max_size) & (min_match_sizes <= max_size)
        )
        word_hashes = hashes[concat_ranges(starts[tier_lines], sizes[tier_lines])]
        bits, lane_idx = (
            np.uint64(1) << (word_hashes & np.uint64(63)),
            (word_hashes >> np.uint64(6)).astype(np.uint8) % n_lanes,
        )
        offsets = lengths_to_offsets(sizes[tier_lines])[:-1]
        matrix = np.stack(
            [
                np.bitwise_xor.reduceat(bits * (lane_idx == lane), offsets)
                for lane in range(n_lanes)
            ],
            axis=1,
        )
        fixed_width = pa.Array.from_buffers(
            pa.binary(8 * n_lanes),
            len(tier_lines),
            [None, pa.py_buffer(matrix.tobytes())],
        )
        line_idx.append(tier_lines)
        bitmaps.append(fixed_width.cast(pa.binary()))
        prev_max_size = max_size
    line_idx = np.concatenate(line_idx)
    sorted_bitmaps = pa.concat_arrays(bitmaps).take(np.argsort(line_idx, kind="stable"))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(line_idx, minlength=len(sizes))), sorted_bitmaps
    )


def _to_lane_matrix(bitmaps: pa.BinaryArray) -> np.ndarray:
    """Convert equal-width bitmaps to a matrix with one row per lane."""
    n_lanes = len(bitmaps[0].as_py()) // 8
    fixed_width = bitmaps.cast(pa.binary(8 * n_lanes))
    flat = np.frombuffer(
        fixed_width.buffers()[1],
        np.uint64,
        len(fixed_width) * n_lanes,
        fixed_width.offset * 8 * n_lanes,
    )
    return flat.reshape(-1, n_lanes).T


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted entries into tables that end on a bucket boundary and have a single bitmap width."""
    pending: list[pa.RecordBatch] = []
    prev_bucket = -1
    for batch in batches:
        buckets = np.concatenate([[prev_bucket], batch["bucket"].to_numpy()])
        boundaries = np.flatnonzero(np.diff(buckets))
        start = 0
        for end in np.union1d(
            np.flatnonzero(np.diff(buckets >> WIDTH_SHIFT)), boundaries[-1:]
        ):
            if len(table := pa.Table.from_batches([*pending, batch[start:end]])):
                yield table
            pending, start = [], end
        pending.append(batch[start:])
        prev_bucket = buckets[-1]
    if pending:
        yield pa.Table.from_batches(pending)
