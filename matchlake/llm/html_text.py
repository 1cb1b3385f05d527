"""Extract the main text of web pages using two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block by length, stop-word density and link density. Ambiguous blocks,
mostly short ones, then take their label from the nearest good or bad neighbours.
Markup is also a signal: boilerplate elements are always excluded, and the boundaries of a marked article
count as good neighbours, so its heading and short trailing lines are kept.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.documents import text_or_empty
from matchlake.llm.html_blocks import Block, split_blocks
from matchlake.llm.tasks import prepare_executors

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on
    or she so that the their there they this to was we were when which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit
    nach nicht oder sich sie sind über um und von war werden wie wird zu zum
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui sa se
    son sont sur un une vous
    al como con del el esta ha las lo los más no o para pero por su sus una y
    """.split())
_PUNCTUATION = string.punctuation + "«»“”„‘’¿¡…"

# Headings that start a reader comment section. Numbered headings such as "3. Comments" belong to the article.
_COMMENTS_HEADING = re.compile(
    r"(?!\d+(?:(?:\.\d\d?)+\.?|[.)])\s)"
    r"[\W\d]*(?:(?:reader )?comments?|leave a (?:comment|reply)|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.I,
)


class BlockLabel(Enum):
    BAD = "bad"
    SHORT = "short"
    NEAR_GOOD = "near good"
    GOOD = "good"


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds, with lengths in characters. Marked articles allow more links and need no stop words."""

    short_length: int = 70
    good_length: int = 150
    low_stop_density: float = 0.10
    good_stop_density: float = 0.18
    max_link_density: float = 0.33
    max_article_link_density: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    rules: BlockRules = BlockRules(),
) -> DataFrame:
    """Add the main text of each page as `text_column`, replacing any existing column of that name.

    Blocks are output in page order, one per line, with whitespace collapsed. A null, empty or
    boilerplate-only page yields an empty string. Malformed markup is parsed on a best-effort basis, and pages
    are never truncated. Rows are processed independently, so duplicates are preserved and there is no shuffle.
    """
    prepare_executors(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py(), rules) for page in html), pa.string()
        )

    return pages.withColumn(text_column, extract(text_or_empty(html_column)))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    blocks = split_blocks(html)
    candidate_mask = _exclude_comment_sections(
        blocks, _content_candidate_mask(blocks), rules
    )
    candidates = [
        block for block, is_candidate in zip(blocks, candidate_mask) if is_candidate
    ]
    marker_level = _find_article_marker_level(candidates, rules)
    keep_mask = _select_content_blocks(blocks, candidate_mask, marker_level, rules)
    if marker_level and not _covers_body(candidates, marker_level, rules):
        keep_mask = [
            primary or fallback
            for primary, fallback in zip(
                keep_mask, _select_content_blocks(blocks, candidate_mask, 0, rules)
            )
        ]
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _select_content_blocks(
    blocks: list[Block],
    candidate_mask: list[bool],
    marker_level: int,
    rules: BlockRules,
) -> list[bool]:
    """Return a mask of the blocks to keep, given the article's `marker_level` (0 if unmarked)."""
    article_mask = [
        marker_level > 0 and block.context.claim == marker_level for block in blocks
    ]
    labels = [
        (
            _classify_block(block, in_article, rules)
            if is_candidate and (in_article or not marker_level or block.context.title)
            else BlockLabel.BAD
        )
        for block, is_candidate, in_article in zip(blocks, candidate_mask, article_mask)
    ]
    return _classify_by_context(
        blocks,
        labels,
        article_mask if marker_level else _main_container_mask(blocks, labels),
    )


def _content_candidate_mask(blocks: list[Block]) -> list[bool]:
    """Return a mask that excludes blocks whose markup indicates boilerplate or comments."""
    # Some sites wrap the whole page, article included, in a form or an element with a boilerplate class or id.
    contexts = [block.context for block in blocks if not block.context.furniture]
    n_wrappers = min((context.suspect for context in contexts), default=0)
    n_wrappers *= any(
        context.suspect == n_wrappers and context.claim > 1 for context in contexts
    )

    candidate_mask = []
    for block in blocks:
        context = block.context
        in_page_header = context.header and not (context.heading and context.claim)
        candidate_mask.append(
            not (context.furniture or context.suspect > n_wrappers or in_page_header)
        )
    return candidate_mask


def _exclude_comment_sections(
    blocks: list[Block], candidate_mask: list[bool], rules: BlockRules
) -> list[bool]:
    """Return `candidate_mask` with comment sections and their headings excluded.

    A section ends with its heading's container, or at the next heading of the same or a higher level. Comments
    follow the body text, so a matching heading above the body is just a counter or label and only it is dropped.
    """
    filtered_mask = []
    comments_heading = None
    text_length = 0
    for block, is_candidate in zip(blocks, candidate_mask):
        context = block.context
        if comments_heading and (
            block.shared_depth < comments_heading.depth
            or (is_candidate and 0 < context.level <= comments_heading.level)
        ):
            comments_heading = None
        is_candidate = is_candidate and not comments_heading
        if is_candidate and context.title:
            text_length = 0
        elif (
            is_candidate and context.heading and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            is_candidate = False
            comments_heading = context if text_length >= rules.short_length else None
        elif (
            is_candidate
            and not context.heading
            and block.link_density <= rules.max_article_link_density
        ):
            text_length += len(block.text)
        filtered_mask.append(is_candidate)
    return filtered_mask


def _find_article_marker_level(blocks: list[Block], rules: BlockRules) -> int:
    """Return the highest article marker level that covers a title or at least a third of the text, or 0 if none does."""
    char_counts, title_levels = Counter(), set()
    for block in blocks:
        if block.link_density <= rules.max_article_link_density:
            char_counts[block.context.claim] += len(block.text)
            title_levels |= {block.context.claim} if block.context.title else set()
    return max(
        (
            level
            for level, n_chars in char_counts.items()
            if level in title_levels or 3 * n_chars >= char_counts.total()
        ),
        default=0,
    )


def _covers_body(blocks: list[Block], marker_level: int, rules: BlockRules) -> bool:
    """Check whether the marker covers non-heading text. A class or id marker must cover at least a third of it."""
    char_counts = Counter()
    for block in blocks:
        if (
            not block.context.heading
            and block.link_density <= rules.max_article_link_density
        ):
            char_counts[block.context.claim] += len(block.text)
    return char_counts[marker_level] > 0 and (
        marker_level > 1 or 3 * char_counts[marker_level] >= char_counts.total()
    )


def _main_container_mask(blocks: list[Block], labels: list[BlockLabel]) -> list[bool]:
    """Return a mask for the container with the most good text, used as a fallback when no article is marked."""
    good_chars = Counter()
    for block, label in zip(blocks, labels):
        good_chars[block.context.container] += len(block.text) * (
            label is BlockLabel.GOOD
        )
    container = max(+good_chars, key=good_chars.get, default=0)
    return [container > 0 and block.context.container == container for block in blocks]


def _classify_block(block: Block, in_article: bool, rules: BlockRules) -> BlockLabel:
    if block.link_density > (
        rules.max_article_link_density if in_article else rules.max_link_density
    ):
        return (
            BlockLabel.SHORT if in_article and block.context.title else BlockLabel.BAD
        )
    if not in_article and "©" in block.text:
        return BlockLabel.BAD
    if len(block.text) < rules.short_length:
        return BlockLabel.SHORT
    words = block.text.lower().split(" ")
    stop_density = sum(
        word.strip(_PUNCTUATION) in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.good_stop_density and len(block.text) >= rules.good_length:
        return BlockLabel.GOOD
    if stop_density >= rules.low_stop_density:
        return BlockLabel.NEAR_GOOD
    return (
        BlockLabel.SHORT
        if in_article or block.context.heading or len(block.text) < rules.good_length
        else BlockLabel.BAD
    )


def _classify_by_context(
    blocks: list[Block], labels: list[BlockLabel], article_mask: list[bool]
) -> list[bool]:
    """Resolve ambiguous labels from neighbouring blocks and return a mask of the blocks to keep.

    A near-good block needs one good neighbour, unless the page has no good blocks. A short block needs two,
    or only the following one if it is a heading. Inside a marked article, ads and link lists do not affect
    adjacent blocks: only the article's good blocks and its boundaries count as neighbours.
    """
    labels = [
        BlockLabel.GOOD if in_article and label is not BlockLabel.BAD else label
        for label, in_article in zip(labels, article_mask)
    ]
    no_good_blocks = BlockLabel.GOOD not in labels
    labels = [
        (
            label
            if label is not BlockLabel.NEAR_GOOD
            else (
                BlockLabel.GOOD
                if prev_good or next_good or no_good_blocks
                else BlockLabel.BAD
            )
        )
        for label, (prev_good, next_good) in zip(labels, _good_neighbours(labels))
    ]
    return [
        label is BlockLabel.GOOD
        or (
            label is BlockLabel.SHORT
            and next_good
            and (prev_good or block.context.heading)
        )
        for block, label, (prev_good, next_good) in zip(
            blocks, labels, _good_neighbours(labels)
        )
    ]


def _good_neighbours(labels: list[BlockLabel]) -> Iterable[tuple[bool, bool]]:
    """Return whether each block's previous and next unambiguous neighbours are good. Page boundaries count as bad."""

    def scan_labels(ordered_labels: Iterable[BlockLabel]) -> list[bool]:
        flags, prev_good = [], False
        for label in ordered_labels:
            flags.append(prev_good)
            prev_good = label is BlockLabel.GOOD or (
                prev_good and label is not BlockLabel.BAD
            )
        return flags

    return zip(scan_labels(labels), reversed(scan_labels(reversed(labels))))
