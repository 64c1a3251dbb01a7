"""Measurement jobs: Avro bulk loads through a projection, and daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Applied to every loaded Avro record: date text to DATE, event renamed,
# quantity as DOUBLE.
LOAD_PROJECTION = ["to_date(dt) AS dt", "event AS measurement", "CAST(quantity AS DOUBLE) AS quantity"]
MEASUREMENT_COLUMNS = "dt DATE, measurement STRING, quantity DOUBLE"


def daily_totals(measurements: DataFrame) -> DataFrame:
    """Readings and summed quantity per day and measurement kind."""
    return (measurements.groupBy("dt", "measurement")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("quantity").alias("total_quantity")))
