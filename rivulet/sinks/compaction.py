"""Compact the partitions of a table that hold many small files, and no others.

File sizes come from the table's own metadata.  Whole files are packed into
larger ones, so a big partition is written by several tasks.  New files go to
a new folder; when all are complete and hold as many rows as before, the
catalog is pointed at them partition by partition.  Readers therefore see the
old or the new files of a partition, never both, and partitions that are not
compacted keep their very files.  Old files stay until the storage's retention
removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root
from rivulet.sinks.tables import quote, quote_column, write_version
from rivulet.sources.manifest import decoded_path


def _files(df: DataFrame, partition: str) -> DataFrame:
    """(value, file, bytes, rows) of every data file; no data column is read."""
    return (df.groupBy(F.col(quote_column(partition)).alias("value"), F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.file_size").alias("bytes"))
            .agg(F.count(F.lit(1)).alias("rows")))


def _packed(files: DataFrame, file_bytes: int) -> DataFrame:
    """The files with the number of the new file that takes them: at most half as many, rounded up."""
    own = Window.partitionBy("value")
    size = F.greatest(F.lit(file_bytes), F.sum("bytes").over(own) / F.ceil(F.count(F.lit(1)).over(own) / 2))
    so_far = F.sum("bytes").over(own.orderBy("file")) - F.col("bytes")
    return files.select("file", F.floor(so_far / size).alias("_pack"))


def compact_partitions(spark: SparkSession, name: str, table_root: str, partition: str, *,
                       max_files: int = 4, file_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite each partition of table ``name`` with more than ``max_files`` files into fewer.

    ``partition`` is the table's only partition column; the catalog must keep
    its partitions, as ``point_table`` makes it do.  New files hold about
    ``file_bytes``.  Returns one row per partition: ``value``, ``files_before``,
    ``files_after`` and ``rewritten``.
    """
    checkpoint_root(spark)
    before = _files(spark.table(name), partition).checkpoint(eager=True)
    counted = before.groupBy("value").agg(F.count(F.lit(1)).alias("files_before"), F.sum("rows").alias("rows"))
    crowded = counted.where(F.col("files_before") > max_files).select("value")
    chosen = [r["value"] for r in crowded.collect()]  # one catalog change each
    if not chosen:
        return counted.select("value", "files_before", F.col("files_before").alias("files_after"), F.lit(False).alias("rewritten"))

    def among(column: str):
        known = [v for v in chosen if v is not None]
        found = F.col(column).isin(known) if known else F.lit(False)
        return found | F.col(column).isNull() if None in chosen else F.coalesce(found, F.lit(False))

    table = spark.table(name)
    packs = _packed(before.where(among("value")), file_bytes)
    rows = table.where(among(quote_column(partition))).select("*", F.col("_metadata.file_path").alias("file")).join(packs, "file")
    path = write_version(rows.repartition(quote_column(partition), "_pack").select(*map(quote_column, table.columns)),
                         table_root, partition_by=[partition])
    after = _files(spark.read.schema(table.schema).parquet(path), partition).groupBy("value").agg(
        F.count(F.lit(1)).alias("files_now"), F.sum("rows").alias("rows_now"),
        F.first(decoded_path(F.regexp_extract("file", "^(.*)/[^/]*$", 1))).alias("folder")).checkpoint(eager=True)
    compared = counted.where(among("value")).withColumnRenamed("value", "old").join(after, F.col("old").eqNullSafe(F.col("value")), "left")
    moves = compared.select(F.col("old").cast("string").alias("value"), "folder", F.equal_null("rows", "rows_now").alias("whole")).collect()
    if not all(m["whole"] for m in moves):
        raise ValueError(f"{name} changed while it was compacted; it keeps its files")
    for move in moves:
        value = "null" if move["value"] is None else "'" + move["value"].replace("\\", "\\\\").replace("'", "\\'") + "'"
        folder = move["folder"].replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {quote(name)} PARTITION ({quote_column(partition)} = {value}) SET LOCATION '{folder}'")
    return (counted.withColumnRenamed("value", "old").join(after, F.col("old").eqNullSafe(F.col("value")), "left")
            .select(F.col("old").alias("value"), "files_before", F.coalesce("files_now", "files_before").alias("files_after"),
                    F.col("files_now").isNotNull().alias("rewritten")))
