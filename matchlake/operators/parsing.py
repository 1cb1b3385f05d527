"""Schema-on-read for JSON strings: parse each document once, extracting only the requested fields."""

from __future__ import annotations

import operator
import secrets
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.leaves import (
    as_flag,
    as_int,
    as_long,
    as_text,
    mark_quoted_strings,
    needs_quote_marker,
    spell_numbers,
)
from matchlake.sources.scratch import materialize, release

PAYLOAD = "payload"

# Randomized so that it cannot collide with a field name in the input.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Readers whose fields are parsed as native types instead of strings. A type mismatch marks the record as corrupt.
_ReaderTypes = Mapping[Callable[[Column], Column], str]
_BOOLEAN_TYPES: _ReaderTypes = {as_flag: "boolean"}
_BOOLEAN_AND_INTEGER_TYPES: _ReaderTypes = {
    **_BOOLEAN_TYPES,
    as_int: "bigint",
    as_long: "bigint",
}


class Field(NamedTuple):
    """A column extracted from the dotted `path` of a JSON object."""

    name: str
    path: str
    read: Callable[[Column], Column] = as_text

    def of(self, parent: str = PAYLOAD) -> Column:
        """Extract the typed value from the parsed struct column `parent`."""
        return self.read(F.col(f"{parent}.{self.path}")).alias(self.name)


class RepeatedField(NamedTuple):
    """The `parts` to extract from each element of the array at `path`, or from each map value if `keyed`."""

    path: str
    parts: Sequence[Field | RepeatedField]
    keyed: bool = False


def build_schema(paths: Iterable[str], nested: Mapping[str, str] | None = None) -> str:
    """Build a DDL struct type with a string at each dotted path, plus the `nested` fields as given."""
    children: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        children.setdefault(head, []).extend([rest] if rest else [])
    types = {
        name: build_schema(rest) if rest else "string"
        for name, rest in children.items()
    }
    return (
        "struct<"
        + ", ".join(
            f"`{name}`: {data_type}"
            for name, data_type in {**types, **(nested or {})}.items()
        )
        + ">"
    )


def with_payload(
    rows: DataFrame, schema: str, json_col: Column | None = None
) -> DataFrame:
    """Parse `json_col` with `schema` into a `payload` struct column.

    Defaults to the `data` column, with quote markers added for the readers in `functions.leaves`. The
    payload is null unless the input is exactly one JSON object. A value of the wrong type, such as a
    number in an array of objects, becomes null without affecting its siblings.
    """
    if json_col is None:
        return _unwrap_payload(
            rows,
            _parse_with_envelope(mark_quoted_strings(F.col("data")), schema),
            schema,
            spell_numbers,
        )
    return _unwrap_payload(
        rows,
        _parse_with_envelope(json_col, schema),
        schema,
        lambda corrupt_record: corrupt_record,
    )


def with_payload_fields(
    rows: DataFrame, parts: Sequence[Field | RepeatedField]
) -> DataFrame:
    """Parse `data` into `payload` like `with_payload`, but only for the readers in `parts`.

    Adding quote markers costs more than parsing, so each document is first parsed unmodified. It is
    reparsed with markers only if a requested value depends on whether it was quoted. Input whose
    `data` column was already replaced with a payload by `parsed_once` is returned unchanged.
    """
    if PAYLOAD in rows.columns and "data" not in rows.columns:
        return rows
    schema = _build_parts_schema(parts, {})
    envelope_schema = _envelope_schema(schema)

    def try_parse(previous: Column, use_markers: Column) -> Column:
        skip_reparse = _can_skip_reparse(previous, parts, _BOOLEAN_TYPES)
        json_col = F.when(use_markers, mark_quoted_strings(F.col("data"))).otherwise(
            F.col("data")
        )
        # Flags are parsed as booleans, so a quoted flag marks the record as corrupt.
        return F.when(use_markers & skip_reparse, previous).otherwise(
            _parse_with_envelope(
                json_col, _build_parts_schema(parts, _BOOLEAN_TYPES)
            ).cast(envelope_schema)
        )

    return _unwrap_payload(
        rows,
        F.aggregate(F.lit([False, True]), F.lit(None).cast(envelope_schema), try_parse),
        schema,
        spell_numbers,
    )


def read_fields(
    rows: DataFrame, fields: Iterable[Field], keep: Iterable[str] = ()
) -> DataFrame:
    """Select typed `fields` from the JSON column `data`, followed by the columns in `keep`."""
    fields = list(fields)
    return with_payload_fields(rows, fields).select(
        *(field.of() for field in fields), *keep
    )


@contextmanager
def parsed_once(
    rows: DataFrame, parts: Sequence[Field | RepeatedField], keep: Iterable[str] = ()
) -> Iterator[list[DataFrame]]:
    """Parse `data` once for several callers of `with_payload_fields`, whose combined fields are `parts`.

    Yields two DataFrames that together replace `rows` within the context. The first has `payload` instead
    of `data`. The second holds the raw documents that need quote markers or repair. Each caller parses
    those with its own schema, so a malformed field requested by one caller cannot affect another.
    """
    envelope_schema = _envelope_schema(
        _build_parts_schema(parts, _BOOLEAN_AND_INTEGER_TYPES)
    )

    def try_parse(reader_types: _ReaderTypes) -> Column:
        parsed = F.array(
            _parse_with_envelope(
                F.col("data"), _build_parts_schema(parts, reader_types)
            )
        )
        return F.get(
            F.transform(
                parsed,
                lambda envelope: F.when(
                    _can_skip_reparse(envelope, parts, reader_types),
                    envelope.cast(envelope_schema),
                ),
            ),
            0,
        )

    values = F.col("_frame")[_SENTINEL]
    # Parsing numbers as strings is expensive, so only fall back to it when they may have been quoted.
    envelope_df = rows.withColumn(
        "_frame",
        F.explode(
            F.array(
                F.coalesce(
                    try_parse(_BOOLEAN_AND_INTEGER_TYPES), try_parse(_BOOLEAN_TYPES)
                )
            )
        ),
    )
    parsed_df = envelope_df.select(
        F.when(_is_complete_document(values), F.get(values, 0)).alias(PAYLOAD),
        F.when(F.col("_frame").isNull(), F.col("data")).alias("data"),
        *keep,
    )
    # The cache stores a nested payload as is, whereas Parquet would shred and reassemble it.
    parsed_df.persist(StorageLevel.DISK_ONLY)
    with ExitStack() as cleanup:
        cleanup.callback(parsed_df.unpersist)
        # This also warms the cache, so concurrent callers do not each populate it.
        unparsed_df = materialize(
            parsed_df.where(F.col("data").isNotNull()).drop(PAYLOAD)
        )
        cleanup.callback(release, unparsed_df)
        yield [parsed_df.where(F.col("data").isNull()).drop("data"), unparsed_df]


def _is_typed(field: Field | RepeatedField, reader_types: _ReaderTypes) -> bool:
    return (
        isinstance(field, Field)
        and field.read in reader_types
        and "." not in field.path
    )


def _build_parts_schema(
    parts: Sequence[Field | RepeatedField], reader_types: _ReaderTypes
) -> str:
    nested = {
        field.path: reader_types[field.read]
        for field in parts
        if _is_typed(field, reader_types)
    }
    for field in parts:
        if isinstance(field, RepeatedField):
            nested[field.path] = (
                "map<string, {}>" if field.keyed else "array<{}>"
            ).format(_build_parts_schema(field.parts, reader_types))
    return build_schema((field.path for field in parts), nested)


def _needs_quote_markers(
    parsed: Column, parts: Sequence[Field | RepeatedField], reader_types: _ReaderTypes
) -> Column:
    def is_ambiguous(field: Field | RepeatedField) -> Column:
        value = reduce(operator.getitem, field.path.split("."), parsed)
        if isinstance(field, Field):
            return needs_quote_marker(value, field.read)
        elements = F.map_values(value) if field.keyed else value
        return F.exists(
            elements,
            lambda element: _needs_quote_markers(element, field.parts, reader_types),
        )

    return reduce(
        operator.or_,
        (is_ambiguous(field) for field in parts if not _is_typed(field, reader_types)),
        F.lit(False),
    )


def _can_skip_reparse(
    envelope: Column, parts: Sequence[Field | RepeatedField], reader_types: _ReaderTypes
) -> Column:
    return envelope["misfit"].isNull() & ~_needs_quote_markers(
        F.get(envelope[_SENTINEL], 0), parts, reader_types
    ).eqNullSafe(True)


def _is_complete_document(values: Column) -> Column:
    return (F.size(values) == 2) & F.get(values, 1)[_SENTINEL]


def _envelope_schema(schema: str) -> str:
    return f"struct<{_SENTINEL}: array<{schema.removesuffix('>')}, {_SENTINEL}: boolean>>, misfit: string>"


def _parse_with_envelope(json_col: Column, schema: str) -> Column:
    # Spark's parsers stop after the first value. To detect trailing content, wrap the input in an array ending in a sentinel.
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_col, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return F.from_json(wrapped_json, _envelope_schema(schema), _STRICT_JSON_OPTIONS)


def _unwrap_payload(
    rows: DataFrame, parsed: Column, schema: str, preprocess: Callable[[Column], Column]
) -> DataFrame:
    corrupt_record = F.col("_frame.misfit")
    values = F.col("_frame")[_SENTINEL]
    # `from_json` is fast, but one mismatched element drops the whole array. Reparse those rows as VARIANT.
    repaired = F.try_variant_get(
        F.try_parse_json(preprocess(corrupt_record)), "$", _envelope_schema(schema)
    )
    is_complete = _is_complete_document(values)
    return (
        # Using a generator stops the optimizer from duplicating the parse expression in downstream filters.
        rows.withColumn("_frame", F.explode(F.array(parsed)))
        .withColumn(
            "_frame",
            F.when(corrupt_record.isNull(), F.col("_frame")).otherwise(repaired),
        )
        .withColumn(
            PAYLOAD,
            F.explode(
                F.array(F.when(is_complete, F.get(values, 0).dropFields(_SENTINEL)))
            ),
        )
        .drop("_frame")
    )
