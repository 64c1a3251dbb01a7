"""File manifests: one row per landed data file, listed by Spark.

The manifest is a DataFrame (path relative to a root, name, size,
modification time, and the full path Spark uses), so load-once jobs can
anti-join it with their load log instead of walking folders on the driver.
Empty files and names starting with ``_`` or ``.`` (markers, hidden files)
are not data and never appear.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "path STRING, name STRING, size_bytes BIGINT, modified_at TIMESTAMP, full_path STRING"


def root_path(root: str) -> str:
    """``root`` without a ``file:`` scheme and trailing slash, as it appears
    inside the paths Spark reports."""
    p = root.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            return p[len(prefix):]
    return p


def relative_to(full_path: Column, root: str) -> Column:
    """The part of ``full_path`` after ``root/``."""
    r = root_path(root) + "/"
    return F.expr(f"substr({_sql_col(full_path)}, instr({_sql_col(full_path)}, '{_esc(r)}') + {len(r)})")


def decoded_path(encoded: Column) -> Column:
    """Undo the URI escaping of ``_metadata.file_path`` (``%20`` for a space),
    keeping a literal ``+`` as is, so it compares with manifest paths."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def file_manifest(spark: SparkSession, root: str, *, glob: str | None = None,
                  name_glob: str | None = None) -> DataFrame:
    """Data files under ``root`` (recursively), or matching ``root/glob``.

    ``name_glob`` filters on the file name only (for example ``*.json``).
    File contents are never read: the binary-file source prunes ``content``.
    """
    reader = spark.read.format("binaryFile")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if glob:
        location = f"{root.rstrip('/')}/{glob}"
    else:
        location = root
        reader = reader.option("recursiveFileLookup", "true")
    try:
        listed = reader.load(location).select("path", "length", "modificationTime")
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return (listed
            .where((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith("."))
            .select(relative_to(F.col("path"), root).alias("path"), name.alias("name"),
                    F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified_at"),
                    F.col("path").alias("full_path")))


def _sql_col(c: Column) -> str:
    name = c._jc.toString()
    return f"`{name}`" if name.isidentifier() else name


def _esc(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")
