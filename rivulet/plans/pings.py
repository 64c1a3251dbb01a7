"""Ping reports over loaded ping rows, using a reusable SQL function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

IS_HIGH_FUNCTION = "CREATE OR REPLACE TEMPORARY FUNCTION is_high(p BIGINT) RETURNS BOOLEAN RETURN p > 200"


def register_is_high(spark: SparkSession) -> None:
    """``is_high(p)``: true above 200, false otherwise, NULL for NULL."""
    spark.sql(IS_HIGH_FUNCTION)


def pings_per_user(spark: SparkSession, pings: DataFrame) -> DataFrame:
    """Per user: loaded pings and those flagged high."""
    register_is_high(spark)
    return spark.sql("""
        SELECT user_id, count(*) AS pings, count_if(is_high(ping)) AS high_pings
        FROM {pings} GROUP BY user_id""", pings=pings)
