"""Scalar column functions used across jobs (all built-in Spark expressions)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}([ T].*)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / _MICROS_PER_DAY).cast("int"))


def epoch_millis_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp truncated to whole seconds."""
    return F.timestamp_seconds(F.floor(col(ms) / 1000))


def is_json_object(text: str | Column) -> Column:
    """Whether text is one complete JSON object; false for NULL, arrays, scalars,
    cut-off text and objects followed by anything else."""
    t = col(text)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(t).isNotNull() & alone, F.lit(False))


def iso_date_or_null(text: str | Column) -> Column:
    """``yyyy-MM-dd`` text (optionally followed by a space or ``T`` and a time)
    as a date; other layouts, impossible dates and blanks give NULL."""
    t = col(text)
    return F.when(t.rlike(ISO_DATE_PREFIX), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def decimal_or_null(text: str | Column, precision: int = 28, scale: int = 2) -> Column:
    """Trimmed text as a decimal; text that is not a number gives NULL."""
    return F.trim(col(text)).try_cast(f"decimal({precision},{scale})")


def regexp_sanitize(text: str | Column) -> Column:
    """Every character other than a letter or digit becomes ``_``."""
    return F.regexp_replace(col(text), "[^a-zA-Z0-9]", "_")


def sanitized_name(name: str) -> str:
    """A column name with each space and hyphen turned into ``_``."""
    return re.sub(r"[ -]", "_", name)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with ``sanitized_name``; a resulting clash is an error."""
    new = [sanitized_name(c) for c in df.columns]
    clashes = sorted({n for n in new if new.count(n) > 1})
    if clashes:
        raise ValueError(f"sanitized column names clash: {clashes}")
    return df.toDF(*new)


def hash_sample(fraction: float, cols: Sequence[str | Column], seed: int = 42) -> Column:
    """Keep-flag for a repeatable sample of about ``fraction`` of the distinct
    values of ``cols``: the choice depends only on those values and ``seed``,
    so all copies of a value are kept or dropped together."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[col(c) for c in cols]), F.lit(buckets))
    return h < F.lit(int(round(fraction * buckets)))

