"""Typed parsers for JSON leaf values that were read as strings.

Feeds send integers as strings or decimals, and use placeholders such as "TBD" in timestamp fields.
Every parser returns null for invalid input, so one malformed value never causes its row to be dropped.

Once read as strings, "2.5" and 2.5 or "[]" and [] are indistinguishable. `mark_quoted_strings` therefore
prefixes ambiguous strings with a marker first, which the parsers use to determine the original JSON type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Unicode noncharacter, reserved for internal use.
QUOTE_MARKER = "\ufdd0"

# Matches an ISO 8601 date or timestamp; group 1 captures it without the UTC offset.
ISO_TIME = r"^\ufdd0?(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?$"

_INTEGER = r"^[+-]?\d+\z"
_NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"

# Together the lookaheads can only match string contents, so the matched quote is an opening quote.
# The first lookahead is only an optimization: it rejects most strings on their first character.
_AMBIGUOUS_STRING = (
    r':\s*+"(?=[-+.0-9eEtf \\\[{\ufdd0])'
    r'(?=[\[{\ufdd0]|true"|false"|[-+0-9]*+(?:\\|[.eE ][-+.0-9eE ]*+["\\]))'
)

# Group 1 spans from the end of the previous match to the next unquoted number; group 2 is that number.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}\]])'


def mark_quoted_strings(document: Column) -> Column:
    """Prepend `QUOTE_MARKER` to JSON string fields that resemble a decimal, boolean, array or object."""
    # Writing the marker as a JSON escape keeps ASCII input in ASCII, which the JVM copies and decodes faster.
    return F.regexp_replace(
        document, _AMBIGUOUS_STRING, rf"$0\\u{ord(QUOTE_MARKER):04x}"
    )


def spell_numbers(document: Column) -> Column:
    """Quote the numbers in marked JSON, for parsers that would otherwise normalize 2.0 to 2."""
    return F.regexp_replace(document, _NEXT_NUMBER, '$1"$2"')


def as_text(leaf: Column) -> Column:
    """Return a JSON string or number as a string, stripping any quote marker."""
    return F.when(leaf.startswith(QUOTE_MARKER), F.substr(leaf, F.lit(2))).when(
        ~_is_container_or_boolean(leaf), leaf
    )


def is_numeric(leaf: Column) -> Column:
    """Check whether a leaf has a type the integer parsers accept: a JSON number or a quoted integer."""
    return leaf.rlike(_NUMBER) | is_integer_string(leaf)


def is_integer_string(text: Column) -> Column:
    """Check whether an entire string, such as a JSON object key, is an integer."""
    return text.rlike(_INTEGER)


def key_as_int(key: Column) -> Column:
    """Parse a JSON object key as a 32-bit integer."""
    return F.when(is_integer_string(key), key.try_cast("int"))


def as_int(leaf: Column) -> Column:
    """Parse a quoted or unquoted 32-bit integer; unquoted decimals are rounded half away from zero."""
    return _as_integer(leaf, "int")


def as_long(leaf: Column) -> Column:
    """Parse a quoted or unquoted 64-bit integer; unquoted decimals are rounded half away from zero."""
    return _as_integer(leaf, "bigint")


def as_flag(leaf: Column) -> Column:
    """Parse a JSON boolean."""
    return F.when(leaf == "true", True).when(leaf == "false", False)


def as_time(leaf: Column) -> Column:
    """Parse an ISO 8601 string as TIMESTAMP_NTZ, discarding any UTC offset without applying it."""
    iso = F.when(
        _has_utc_timestamp_format(leaf), _byte_substring(leaf, 1, 19)
    ).otherwise(F.regexp_extract(leaf, ISO_TIME, 1))
    return iso.try_cast("timestamp_ntz")


def needs_quote_marker(leaf: Column, parser: Callable[[Column], Column]) -> Column:
    """Check whether `parser` needs to know if this unmarked leaf was quoted. Treat a null result as false."""
    if parser in (as_int, as_long):
        return ~leaf.try_cast("bigint").cast("string").eqNullSafe(leaf)
    if parser is as_time:
        return leaf.startswith(QUOTE_MARKER)
    # The comparison is only a short-circuit: digits and uppercase letters sort before every value checked next.
    is_ambiguous = (leaf >= "[") & (
        _is_container_or_boolean(leaf) | leaf.startswith(QUOTE_MARKER)
    )
    return (
        is_ambiguous
        if parser is as_text
        else is_ambiguous | leaf.rlike(r"^[-+.0-9eE ]+\z")
    )


def _has_utc_timestamp_format(leaf: Column) -> Column:
    """Whether a leaf is laid out as 2025-01-10T18:00:00Z, which is far cheaper to test than `ISO_TIME`.

    The digits are left to the cast, but for the last: in its place the cast would accept a blank, a dot or a zone.
    """
    matches_format = (
        (F.octet_length(leaf) == 20)
        & leaf.endswith("Z")
        & _byte_substring(leaf, 19).between("0", "9")
    )
    for position, separator in {5: "-", 8: "-", 11: "T", 14: ":", 17: ":"}.items():
        matches_format &= _byte_substring(leaf, position) == separator
    return matches_format


def _byte_substring(text: Column, place: int, count: int = 1) -> Column:
    """Return `count` bytes from 1-based position `place`, avoiding the scan that character indexing requires."""
    return F.substring(text.cast("binary"), place, count).cast("string")


def _is_container_or_boolean(leaf: Column) -> Column:
    return leaf.startswith("{") | leaf.startswith("[") | leaf.isin("true", "false")


def _as_integer(leaf: Column, data_type: str) -> Column:
    # Cast through decimal, because a double would lose precision on 64-bit ids.
    # Quoted decimals start with the quote marker, so both casts reject them.
    return F.coalesce(
        leaf.try_cast(data_type), leaf.try_cast("decimal(38,0)").try_cast(data_type)
    )
