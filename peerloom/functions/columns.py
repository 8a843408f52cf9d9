"""Column expression and DataFrame helpers."""

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, regexp_substr

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def exprs(*expressions: str) -> list[Column]:
    """Parse SQL expressions into columns for `agg`, which has no `selectExpr` equivalent."""
    return [expr(expression) for expression in expressions]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def extract_block(title_column: str) -> Column:
    """Extract the block from a task title: the shortest non-empty prefix followed by a digit, or null if none."""
    return regexp_substr(title_column, lit(r"(?s)\A.[^0-9]*+(?=[0-9])"))


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Compute a percentage, rounded half up with exact integer arithmetic; null if `denominator` is 0."""
    return expr(f"(200 * {numerator} + {denominator}) div nullif(2 * {denominator}, 0)")


def explode_rule_violations(rules: Mapping[str, str]) -> Column:
    """Generate one `rule` row for each named SQL condition that evaluates to true."""
    violations_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return expr(f"explode(array_compact(array({violations_sql}))) AS rule")


def time_to_microseconds(time: dt.time) -> int:
    """Convert a time of day to microseconds since midnight."""
    return (
        time.hour * HOUR_US
        + time.minute * MINUTE_US
        + time.second * SECOND_US
        + time.microsecond
    )
