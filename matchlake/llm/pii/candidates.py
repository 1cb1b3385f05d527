"""High-recall PII candidate generation and feature extraction for the classifier."""

from __future__ import annotations

import re
from collections.abc import Iterator

from matchlake.llm.pii.patterns import KINDS, Span, is_octet, passes_luhn

CONTEXT_CHARS = 32
MAX_DIGIT_GROUPS = 7

# Context keywords for each PII kind, non-PII numbers and units, followed by common top-level domains.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email mail mailto write",
    "ip": "address client host ip ipv login server",
    "card": "amex card carte cc credit debit karte kreditkarte mastercard tarjeta visa",
    "phone": "appelez call cell dial fax handy llame mobile móvil phone tel telefon telephone teléfono tél téléphone",
    "other": "build code date id invoice isbn item order part ref reference scores serial sku total tracking version",
    "unit": "bytes dollars eur euros kg km people points units usd views",
}
TOP_LEVEL_DOMAINS = frozenset(
    "au ca ch co com de edu es eu fr gov info io it net nl org uk us".split()
)

_CONTEXT_KEYWORD_SETS = [
    frozenset(words.split()) for words in CONTEXT_KEYWORDS.values()
]
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile("[0-9]+")
_DATE = re.compile(
    r"(?:19|20)\d\d([-./])\d\d?\1\d\d?\b|\b\d\d?([-./])\d\d?\2(?:19|20)\d\d"
)

_DOT = r"(?:\.| ?[\[({](?i:dot|\.)[\])}] ?| (?i:dot) )"
_AT = re.compile(r" ?@ ?| ?[\[({](?i:at)[\])}] ?| (?:at|AT) ")
_LOCAL_PIECE = re.compile(rf"(?<![\w%+-])(?=[\w%+-]+(?:{_DOT}[\w%+-]+)*\Z)")
_DOMAIN = re.compile(rf"[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,8}}")
_DOTTED_LABEL = re.compile(rf"{_DOT}[\w-]+")
_IP_V4 = re.compile(
    rf"[0-9](?<![0-9]{{2}})(?=([0-9]{{0,2}}(?:{_DOT}[0-9]{{1,3}}){{3}})(?![0-9]))"
)
_IP_V6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
_NUMBER = re.compile(r"[0-9][0-9]*(?:[ \u00a0()./-]{1,3}[0-9]+)*")
_MAX_LOCAL_PART_LENGTH = 64

# A text that does not match `PREFILTER_PATTERN` has no plain spans or candidates. Arrow evaluates the
# pattern and only recognizes ASCII word characters, so any non-ASCII character counts as part of a label.
_LABEL_CHAR = r"(?:[\w-]|[^\x00-\x7f\w])"
PREFILTER_PATTERN = (
    rf"[0-9@]|(?:{_AT.pattern}){_LABEL_CHAR}+{_DOT}{_LABEL_CHAR}|:[A-Fa-f]*:"
)


def find_candidates(text: str) -> Iterator[Span]:
    """Yield every span that could be PII. Spans may overlap, and the same range may appear under two kinds."""
    for at_match in _AT.finditer(text):
        if domain := _DOMAIN.match(text, at_match.end()):
            label_ends = [
                label.end() for label in _DOTTED_LABEL.finditer(text, *domain.span())
            ]
            for local_part in _LOCAL_PIECE.finditer(
                text,
                max(0, at_match.start() - _MAX_LOCAL_PART_LENGTH),
                at_match.start(),
            ):
                yield from (
                    Span("email", local_part.start(), end) for end in label_ends
                )
    yield from (
        Span("ip", match.start(), match.end(1)) for match in _IP_V4.finditer(text)
    )
    if ":" in text:
        yield from (Span("ip", *match.span()) for match in _IP_V6.finditer(text))
    for number in _NUMBER.finditer(text):
        yield from _digit_windows(
            text, [group.span() for group in _DIGITS.finditer(text, *number.span())]
        )


def extract_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    features = [
        *(span.kind == kind for kind in KINDS),
        *_format_features(value),
        *_context_features(before, after),
    ]
    return [float(feature) for feature in features]


def _digit_windows(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield each run of consecutive digit groups whose digit count fits a phone or card number."""
    for i, (start, _) in enumerate(groups):
        phone_start = start - (text[start - 1 : start] in ("+", "("))
        n_digits = 0
        for group_start, group_end in groups[i : i + MAX_DIGIT_GROUPS]:
            n_digits += group_end - group_start
            if 7 <= n_digits <= 15:
                yield Span("phone", phone_start, group_end)
            if 13 <= n_digits <= 19:
                yield Span("card", start, group_end)


def _format_features(value: str) -> list:
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    group_lengths = [len(group) for group in groups] or [0]
    words = _LETTERS.findall(value.lower()) or [""]
    return [
        len(value),
        len(digits),
        len(groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        group_lengths[len(group_lengths) // 2],
        digits.startswith("0"),
        digits.startswith("1"),
        digits.startswith(("3", "4", "5", "6")),
        *(
            value.count(separator)
            for separator in (" ", ".", "-", "/", ":", "::", "@", "[")
        ),
        value.count("(") - value.count(")"),
        value.startswith("+"),
        value.startswith("("),
        passes_luhn(digits),
        all(map(is_octet, groups)),
        bool(_DATE.search(value)),
        " at " in value,
        words.count("dot"),
        len(words[-1]) if value[-1].isalpha() else 0,
        words[-1] in TOP_LEVEL_DOMAINS,
    ]


def _context_features(before: str, after: str) -> list:
    words_before = _LETTERS.findall(before.lower())[::-1]
    words_after = _LETTERS.findall(after[:12].lower())[:1]
    keyword_distances = [
        next((i for i, word in enumerate(words_before) if word in keywords), 99)
        for keywords in _CONTEXT_KEYWORD_SETS
    ]
    return [
        *keyword_distances,
        not _CONTEXT_KEYWORD_SETS[-1].isdisjoint(words_after),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        before[-1:] in ("+", "("),
        before.rstrip()[-1:] in ("#", "$", "€", "£"),
        # Whether the candidate is a substring of a longer value.
        bool(re.search(r"[0-9][ ()./-]{1,3}\Z", before)),
        bool(re.match(r"[ ()./:-]{1,3}[0-9]", after)),
        bool(re.search(rf"\w(?:{_DOT}|-)\Z", before)),
        bool(re.match(rf"(?:{_DOT}|-)\w", after)),
    ]
