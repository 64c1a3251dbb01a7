"""Column-level helpers: projections to a declared layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Columns of ``ddl`` (``name type, ...``) in that order, cast to their
    types; columns the frame lacks are NULL."""
    out = []
    for part in ddl.split(","):
        name, typ = part.strip().split(None, 1)
        c = F.col(f"`{name}`").cast(typ) if name in df.columns else F.lit(None).cast(typ)
        out.append(c.alias(name))
    return df.select(*out)


def cast_by_position(df: DataFrame, ddl: str) -> DataFrame:
    """Take ``df``'s columns by position and cast them to the declared
    ``name type`` list, as an ``INSERT ... SELECT`` does."""
    parts = [p.strip().split(None, 1) for p in ddl.split(",")]
    if len(parts) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns for {len(parts)} declared")
    return df.select(*[F.col(f"`{c}`").cast(t).alias(n) for c, (n, t) in zip(df.columns, parts)])
