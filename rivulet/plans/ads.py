"""Ad impression and click jobs (batch reports; stream joins live in
``rivulet.streaming.ad_joins``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.scalar import hash_sample, utc_date
from rivulet.sources.files import read_table_file

CLICK_WINDOW_SECONDS = 60
SAMPLE_FRACTION = 0.10
SAMPLE_SEED = 42


def click_through_daily(impressions: DataFrame, clicks: DataFrame,
                        window_seconds: int = CLICK_WINDOW_SECONDS) -> DataFrame:
    """Per ad and UTC day: distinct impressions, those clicked within the
    window, and the click rate.

    Time is divided into slots as long as the window.  An impression is clicked
    if the last click of its own slot is not before it, or if the first click of
    the next slot is within the window.  So one row per ad and slot stands for
    all its clicks, and no pairs are formed however popular an ad is.
    """
    def slot(time: str) -> Column:
        return F.floor(F.unix_micros(time) / (window_seconds * 1_000_000))

    by_slot = clicks.groupBy("adId", slot("clickTime").alias("slot")).agg(
        F.min("clickTime").alias("first"), F.max("clickTime").alias("last"))
    never = F.lit(None).cast("timestamp")
    reachable = (by_slot.select("adId", "slot", "last", never.alias("next"))
                 .union(by_slot.select("adId", F.col("slot") - 1, never, "first"))
                 .groupBy(F.col("adId").alias("clicked_ad"), F.col("slot").alias("clicked_slot"))
                 .agg(F.max("last").alias("last"), F.max("next").alias("next")))
    shown = impressions.select("adId", "impressionTime").distinct().withColumn("slot", slot("impressionTime"))
    time = F.col("impressionTime")
    hit = (F.col("last") >= time) | (F.col("next") <= time + F.make_dt_interval(secs=F.lit(window_seconds)))
    return (shown.join(reachable, (F.col("adId") == F.col("clicked_ad")) & (F.col("slot") == F.col("clicked_slot")), "left")
            .groupBy("adId", utc_date("impressionTime").alias("day"))
            .agg(F.count(F.lit(1)).alias("impressions"), F.count_if(hit).alias("clicked"))
            .withColumn("click_rate", F.col("clicked") / F.col("impressions")))


def sample_impressions(impressions: DataFrame, fraction: float = SAMPLE_FRACTION,
                       seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample that keeps or drops all copies of an impression."""
    return impressions.where(hash_sample(fraction, ["adId", "impressionTime"], seed))


def ad_click_through_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_through_daily(read_table_file(spark, tables_dir, "ad_impressions"),
                               read_table_file(spark, tables_dir, "ad_clicks"))


def ad_impressions_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    imps = read_table_file(spark, tables_dir, "ad_impressions")
    return sample_impressions(imps.select("adId", "impressionTime", "received_at"))


AD_CLICK_THROUGH_DAILY_SQL = """
WITH imp AS (SELECT DISTINCT adId, impressionTime FROM ad_impressions),
f AS (SELECT i.adId, i.impressionTime,
             EXISTS (SELECT 1 FROM ad_clicks c WHERE c.adId = i.adId
                     AND c.clickTime >= i.impressionTime
                     AND c.clickTime <= i.impressionTime + INTERVAL 1 MINUTE) AS hit
      FROM imp i)
SELECT adId, CAST(timezone('UTC', impressionTime) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS clicked,
       count(*) FILTER (WHERE hit) / count(*) AS click_rate
FROM f GROUP BY 1, 2
"""
