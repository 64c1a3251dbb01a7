"""Stream-stream joins of ad impressions and clicks.

* ``matches_unbounded``: equi-join on the ad id with no watermark (state
  grows without bound; every pair is found whatever the lateness).
* ``attributed``: a click matches an impression of the same ad when
  ``impressionTime <= clickTime <= impressionTime + 1 minute``.  Watermarks
  (10 s on impressions, 20 s on clicks) plus this range let Spark drop state
  that can no longer match, so state stays bounded.  ``how`` may be
  ``inner``, ``left_outer`` or ``right_outer``; outer rows are emitted once
  the watermark shows no match can still arrive.
* ``same_window``: impressions and clicks of one ad in the same one-minute
  tumbling event-time window.

A finite input never advances the watermark past its own last minute.  To
release the final outer rows, the input may end with one flush row per side
at ``FLUSH_AT`` with an ad id that no ad and no other flush row has (not NULL:
Spark may drop rows with NULL keys before they move the watermark);
``without_flush_rows`` removes anything they produce from the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IMPRESSION_DELAY = "10 seconds"
CLICK_DELAY = "20 seconds"
WINDOW = "1 minute"
FLUSH_AT = dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)

_RANGE = ("clickAdId = impressionAdId AND clickMinute = impressionMinute AND clickTime >= impressionTime "
          "AND clickTime <= impressionTime + interval 1 minute")


def _impressions(df: DataFrame, watermark: bool = True) -> DataFrame:
    d = df.select(F.col("adId").alias("impressionAdId"), "impressionTime")
    return d.withWatermark("impressionTime", IMPRESSION_DELAY) if watermark else d


def _clicks(df: DataFrame, watermark: bool = True) -> DataFrame:
    d = df.select(F.col("adId").alias("clickAdId"), "clickTime")
    return d.withWatermark("clickTime", CLICK_DELAY) if watermark else d


def without_flush_rows(df: DataFrame, *time_cols: str) -> DataFrame:
    """Drop rows produced by flush rows (any time column at ``FLUSH_AT`` or later)."""
    keep = F.lit(True)
    for c in time_cols:
        keep = keep & (F.col(c).isNull() | (F.col(c) < F.lit(FLUSH_AT)))
    return df.where(keep)


def matches_unbounded(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every (impression, click) pair of one ad; no watermark, no time bound."""
    imps = impressions.select("adId", "impressionTime")
    clks = clicks.select("adId", "clickTime")
    return imps.join(clks, "adId")


def attributed(impressions: DataFrame, clicks: DataFrame, how: str = "inner") -> DataFrame:
    """Clicks within one minute after an impression of the same ad.

    The join key holds the minute too, which spreads the state of a very popular
    ad.  A click may follow in the next minute, so one side is repeated for both:
    the one that has no unmatched rows in the result, as those would repeat.
    """
    if how not in ("inner", "left_outer", "right_outer"):
        raise ValueError(f"unsupported join type {how}")
    shown = F.floor(F.unix_micros("impressionTime") / 60_000_000)
    clicked = F.floor(F.unix_micros("clickTime") / 60_000_000)
    if how == "left_outer":
        clicked = F.explode(F.array(clicked, clicked - 1))
    else:
        shown = F.explode(F.array(shown, shown + 1))
    joined = _impressions(impressions).withColumn("impressionMinute", shown).join(
        _clicks(clicks).withColumn("clickMinute", clicked), F.expr(_RANGE), how)
    out = joined.select("impressionAdId", "impressionTime", "clickAdId", "clickTime")
    return without_flush_rows(out, "impressionTime", "clickTime")


def same_window(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Pairs of one ad whose event times fall in the same one-minute window.

    The window is computed before the watermark is declared, so each side keeps
    one event-time column.  Two times in one window are less than a minute
    apart; stating that range lets Spark evict join state by event time.
    """
    imps = (impressions.select(F.col("adId").alias("impressionAdId"), "impressionTime")
            .withColumn("iw", F.window("impressionTime", WINDOW))
            .withWatermark("impressionTime", IMPRESSION_DELAY))
    clks = (clicks.select(F.col("adId").alias("clickAdId"), "clickTime")
            .withColumn("cw", F.window("clickTime", WINDOW))
            .withWatermark("clickTime", CLICK_DELAY))
    cond = F.expr("impressionAdId = clickAdId AND iw = cw "
                  "AND clickTime > impressionTime - interval 1 minute "
                  "AND clickTime < impressionTime + interval 1 minute")
    joined = imps.join(clks, cond)
    out = joined.select(F.col("impressionAdId").alias("adId"),
                        F.col("iw.start").alias("window_start"), F.col("iw.end").alias("window_end"),
                        "impressionTime", "clickTime")
    return without_flush_rows(out, "impressionTime", "clickTime")
