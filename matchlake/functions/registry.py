"""The library's business rules as SQL UDFs. Catalyst inlines them, so they add no runtime overhead."""

from __future__ import annotations

from pyspark.sql import SparkSession

from matchlake.functions.clock import LOCAL_ZONE

SQL_FUNCTIONS = {
    "get_match_result": """(home BIGINT, away BIGINT) RETURNS STRING
        RETURN if(home <> away, if(home > away, 'HOME_WIN', 'AWAY_WIN'), 'DRAW')""",
    "get_points": """(scored BIGINT, conceded BIGINT) RETURNS INT
        RETURN if(scored >= conceded, if(scored > conceded, 3, 1), 0)""",
    "implied_probability": """(price DOUBLE) RETURNS DOUBLE
        RETURN if(price < 0, -price, 100) / (abs(nullif(price, 0)) + 100)""",
    "market_predicted_result": """(home DOUBLE, away DOUBLE, draw DOUBLE) RETURNS STRING
        RETURN nvl2(
            home + away + draw,
            if(home < least(away, draw), 'HOME_WIN', if(away < least(home, draw), 'AWAY_WIN', 'DRAW')),
            NULL)""",
    "utc_to_pl": f"""(utc TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ
        RETURN convert_timezone('UTC', '{LOCAL_ZONE}', utc)""",
}


def register_sql_functions(spark: SparkSession, schema: str | None = None) -> None:
    """Create or replace the SQL functions: permanent in `schema` if given, otherwise session-scoped."""
    for name, definition in SQL_FUNCTIONS.items():
        function_clause = (
            f"FUNCTION `{schema}`.{name}" if schema else f"TEMPORARY FUNCTION {name}"
        )
        spark.sql(f"CREATE OR REPLACE {function_clause}{definition}")
