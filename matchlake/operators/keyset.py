"""Filter a large stored table by a small set of keys without a shuffle or a full scan."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import lookup_join
from matchlake.sources.scratch import materialize_measured

# Maximum number of keys to push down to the Parquet reader as an IN list.
MAX_IN_LIST_KEYS = 5_000


@dataclass(frozen=True)
class KeySet:
    """Distinct `keys`, and a `bounds` predicate that matches the rows within their range.

    The keys are materialized, so Spark knows their size and broadcasts them if they are small enough. The
    bounds are pushed down to the Parquet scan, which skips row groups whose ids or dates are out of range.
    Ids and names are not clustered, so small sets use an IN list, which the reader can check against each
    row group's Bloom filter.
    """

    keys: DataFrame
    bounds: Column
    has_nulls: bool

    @classmethod
    def of(cls, df: DataFrame) -> KeySet:
        """Build a key set from the distinct rows of `df`."""
        # Collect the min and max as strings to avoid time zone conversion.
        aggregations = {
            "low": F.min,
            "high": F.max,
            "null": lambda column: F.bool_or(column.isNull()),
        }
        keys_df, metrics = materialize_measured(
            df.distinct(),
            keys=F.count("*"),
            **{
                f"{stat}_{name}": aggregate(F.col(name)).cast("string")
                for name in df.columns
                for stat, aggregate in aggregations.items()
            },
        )
        collected_keys = (
            keys_df.toArrow() if 0 < metrics["keys"] <= MAX_IN_LIST_KEYS else None
        )
        bounds = F.lit(True)
        for name, dtype in df.dtypes:
            predicate = F.col(name).between(
                *(
                    F.lit(metrics[f"{bound}_{name}"]).cast(dtype)
                    for bound in ("low", "high")
                )
            )
            if (
                collected_keys
                and dtype in ("string", "bigint")
                and (values := collected_keys[name].drop_null().unique().to_pylist())
            ):
                predicate = F.expr(
                    f"`{name}` IN ({', '.join(map(_sql_literal, values))})"
                )
            bounds &= (
                predicate | F.col(name).isNull()
                if metrics[f"null_{name}"] == "true"
                else predicate
            )
        return cls(
            keys_df,
            bounds,
            any(metrics[f"null_{name}"] == "true" for name in df.columns),
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that match one of the keys."""
        if self.has_nulls:
            return lookup_join(
                df.where(self.bounds), self.keys, self.keys.columns, "left_semi"
            )
        # Unlike a null-safe join, a plain equi-join lets a downstream groupBy on the keys skip its shuffle.
        return (
            df.where(self.bounds)
            .join(self.keys, self.keys.columns, "left_semi")
            .select(*df.columns)
        )


def _sql_literal(value: str | int) -> str:
    """Format a value as a SQL literal, which is much faster than building thousands of literal columns."""
    if isinstance(value, int):
        return f"{value}L"
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w .:-]*", value)
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )
