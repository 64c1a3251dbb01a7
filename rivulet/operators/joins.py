"""Batch range joins on a key plus a time interval.

A pair matches when the keys are equal and ``lower <= right_time - left_time
<= upper``.  Instead of joining on the key alone (a hot key would put all its
rows in one task and compare every pair of them), both sides also join on a
time bucket: each left row is repeated for the few buckets its interval
touches, each right row sits in exactly one bucket, so every matching pair
meets exactly once and a hot key is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET = "_time_bucket"


def _bucket_of(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def interval_join_parts(left: DataFrame, right: DataFrame, *, key: str, left_time: str,
                        right_time: str, lower_seconds: int, upper_seconds: int,
                        bucket_seconds: int | None = None) -> tuple[DataFrame, DataFrame, Column]:
    """Bucketed left and right frames plus the join condition.

    The returned frames carry a bucket column; join them on ``condition`` with
    any join type that keeps each left row's bucket copies apart (inner, or an
    outer join followed by a grouping on the left row).
    """
    if upper_seconds < lower_seconds:
        raise ValueError("upper bound below lower bound")
    size = bucket_seconds or max(1, upper_seconds - lower_seconds)
    lt, rt = F.col(left_time), F.col(right_time)
    lo = _bucket_of(lt + F.make_dt_interval(secs=F.lit(lower_seconds)), size)
    hi = _bucket_of(lt + F.make_dt_interval(secs=F.lit(upper_seconds)), size)
    lb = left.withColumn(_BUCKET, F.explode(F.sequence(lo, hi)))
    rb = right.withColumn(_BUCKET, _bucket_of(rt, size))
    cond = ((lb[key] == rb[key]) & (lb[_BUCKET] == rb[_BUCKET])
            & (rb[right_time] >= lb[left_time] + F.make_dt_interval(secs=F.lit(lower_seconds)))
            & (rb[right_time] <= lb[left_time] + F.make_dt_interval(secs=F.lit(upper_seconds))))
    return lb, rb, cond


def interval_inner_join(left: DataFrame, right: DataFrame, *, key: str, left_time: str,
                        right_time: str, lower_seconds: int, upper_seconds: int,
                        bucket_seconds: int | None = None) -> DataFrame:
    """Every matching (left row, right row) pair; keys must be named apart."""
    lb, rb, cond = interval_join_parts(left, right, key=key, left_time=left_time,
                                       right_time=right_time, lower_seconds=lower_seconds,
                                       upper_seconds=upper_seconds, bucket_seconds=bucket_seconds)
    return lb.join(rb, cond, "inner").drop(lb[_BUCKET]).drop(rb[_BUCKET])
