"""SQL functions that return a table for each row they are called with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.snapshot import Snapshot
from .profile import SUBSCRIBERS, table_rows

DATE_RANGE = "STRUCT<lower: DATE, upper: DATE, lower_inc: BOOLEAN, upper_inc: BOOLEAN, empty: BOOLEAN>"
#: The first day of each month that shares a day with a range; an open or empty range gives none.
PLAN_MONTHS = """
    SELECT explode(CASE WHEN first <= last THEN sequence(trunc(first, 'MM'), trunc(last, 'MM'), INTERVAL 1 MONTH) ELSE array() END)
    FROM (SELECT CASE WHEN period.lower_inc THEN period.lower ELSE date_add(period.lower, 1) END AS first,
                 CASE WHEN period.upper_inc THEN period.upper ELSE date_sub(period.upper, 1) END AS last)
"""


def register_table_function(spark: SparkSession, name: str, params: list[tuple[str, str]], returns: list[tuple[str, str]], body: str) -> None:
    """Register a function whose SQL ``body`` gives none, one or many rows for each call.

    Spark puts the body in the caller's plan, so it runs like any other SQL.
    """
    listed = lambda pairs: ", ".join(f"{column} {kind}" for column, kind in pairs)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({listed(params)}) RETURNS TABLE ({listed(returns)}) RETURN {body}")


def call_for_each_row(df: DataFrame, keep: list[str], call: str) -> DataFrame:
    """``keep`` of each row beside every row that ``call`` returns for it; rows for which it returns none are left out."""
    return df.sparkSession.sql(f"SELECT {', '.join(f'called.`{c}`' for c in keep)}, given.* FROM {{called}} AS called, LATERAL {call} AS given", called=df)


def apply_table_function(spark: SparkSession, folder: str) -> DataFrame:
    """The months that each subscriber's plan covers."""
    register_table_function(spark, "plan_months", [("period", DATE_RANGE)], [("month", "DATE")], PLAN_MONTHS)
    return call_for_each_row(table_rows(Snapshot(spark, folder), SUBSCRIBERS, keep=()), ["id"], "plan_months(called.plan_period)")
