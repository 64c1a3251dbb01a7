"""Regional order flows: per-region CSV folders appended into one orders
table, and daily totals over it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.manifest import file_manifest
from rivulet.streaming.flows import csv_header_stream, follow_flows, read_flows, run_flow
from rivulet.streaming.sources import file_reader

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "amount", "status"]
ORDER_SCHEMA = ", ".join(f"{c} STRING" for c in ORDER_COLUMNS)


def has_files(spark: SparkSession, folder: str, name_glob: str = "*.csv") -> bool:
    return file_manifest(spark, folder, name_glob=name_glob).limit(1).count() > 0


def run_region_flows(spark: SparkSession, orders_root: str, target: str, state_root: str,
                     regions: Sequence[str], *, modified_from: str | None = None) -> None:
    """Run one append flow per region folder (``flow`` = region name)."""
    for region in regions:
        folder = f"{orders_root}/{region}"
        if not has_files(spark, folder):
            continue
        stream = csv_header_stream(spark, folder, f"{state_root}/{region}/_schema")
        if modified_from:
            stream = stream.where(F.col("_metadata.file_modification_time") >= F.lit(modified_from).cast("timestamp"))
        run_flow(stream, target, region, f"{state_root}/{region}/_checkpoint", ORDER_COLUMNS)


def run_backfill_flow(spark: SparkSession, orders_root: str, target: str, state_root: str,
                      regions: Sequence[str], modified_before: str, name: str = "backfill") -> None:
    """One-time flow over the files of all regions older than ``modified_before``."""
    streams = []
    for region in regions:
        folder = f"{orders_root}/{region}"
        if not has_files(spark, folder):
            continue
        s = csv_header_stream(spark, folder, f"{state_root}/{name}/{region}/_schema")
        s = s.where(F.col("_metadata.file_modification_time") < F.lit(modified_before).cast("timestamp"))
        streams.append(s.select(*ORDER_COLUMNS))
    if not streams:
        return
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    run_flow(union, target, name, f"{state_root}/{name}/_checkpoint", ORDER_COLUMNS)


def orders_target(spark: SparkSession, target: str) -> DataFrame:
    return read_flows(spark, target, ORDER_COLUMNS)


def daily_totals(orders: DataFrame) -> DataFrame:
    """Orders and summed amounts per flow and order date."""
    return (orders.groupBy("flow", "order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.expr("try_cast(trim(amount) AS DECIMAL(28,2))")).cast("decimal(28,2)").alias("total_amount")))


def positional_union_stream(spark: SparkSession, orders_root: str, regions: Sequence[str]) -> DataFrame:
    """One stream over all region folders read with the same positional
    schema (header lines skipped), keeping duplicates."""
    streams = [file_reader(spark, ORDER_SCHEMA).option("header", "true")
               .option("pathGlobFilter", "*.csv").csv(f"{orders_root}/{r}")
               for r in regions if has_files(spark, f"{orders_root}/{r}")]
    union = streams[0]
    for s in streams[1:]:
        union = union.union(s)
    return union


LEDGER = {"order_id": "BIGINT", "customer_id": "BIGINT", "order_date": "DATE", "amount": "DECIMAL(18,2)", "status": "STRING"}


def update_ledger(spark: SparkSession, target: str, ledger: str, run: int) -> None:
    """Append the orders that the ledger has not had yet, typed, under the number of this run.

    Text that does not fit its column's type gives NULL and the row stays.
    """
    def append(orders: DataFrame, batch_id: int) -> None:
        typed = [F.col(c).try_cast(t).alias(c) for c, t in LEDGER.items()]
        orders.select(F.col("flow").alias("region"), *typed, F.lit(run).alias("ledger_run")).write.mode("overwrite").parquet(
            f"{ledger}/data/batch_id={batch_id}")

    follow_flows(spark, target, ORDER_COLUMNS, append, f"{ledger}/_checkpoint")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    return spark.read.parquet(f"{ledger}/data").drop("batch_id")
