"""Table sinks: save, publish-by-repointing, insert and overwrite.

Spark's Parquet overwrite deletes the old files before the new ones are
complete.  ``publish`` therefore writes every refresh to a new version folder
and only then points the catalog table at it, so a failed refresh leaves the
previous table readable and unchanged.  Old version folders are kept; removing
them is left to the operator's retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def quote_column(name: str) -> str:
    return f"`{name}`"


def write_version(df: DataFrame, table_root: str, *, partition_by: Sequence[str] = (),
                  fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` to a new version folder under ``table_root``; return its path."""
    path = f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"
    writer = df.write.format(fmt).mode("errorifexists")
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def point_table(spark: SparkSession, name: str, path: str, *, fmt: str = "parquet",
                partition_by: Sequence[str] = (), comment: str | None = None,
                properties: dict[str, str] | None = None) -> None:
    """Make catalog table ``name`` an external table over ``path``.

    The table is declared under a name of its own first, so that a failure
    leaves the previous table as it was.
    """
    schema = spark.read.format(fmt).load(path).schema
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    new = f"{name}__new"
    ddl = f"CREATE TABLE {quote(new)} ({cols}) USING {fmt}"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(quote(c) for c in partition_by) + ")"
    ddl += f" LOCATION '{path}'"
    if comment:
        ddl += " COMMENT " + _sql_string(comment)
    if properties:
        ddl += " TBLPROPERTIES (" + ", ".join(
            f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items()) + ")"
    spark.sql(f"DROP TABLE IF EXISTS {quote(new)}")
    spark.sql(ddl)
    if partition_by:
        try:
            spark.sql(f"ALTER TABLE {quote(new)} RECOVER PARTITIONS")
        except AnalysisException as e:
            # A folder written by a streaming query is listed through its
            # commit log; its partitions are not tracked in the catalog.
            if "NOT_A_PARTITIONED_TABLE" not in str(e):
                raise
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(f"ALTER TABLE {quote(new)} RENAME TO {quote(name)}")


def save_new_table(spark: SparkSession, df: DataFrame, name: str, table_root: str) -> None:
    """Save ``df`` as table ``name``; raises, and changes nothing, if the table exists."""
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} exists; publish() replaces it")
    publish(spark, df, name, table_root)


def append_by_position(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append the rows of ``df`` to table ``name``, matching columns by position
    and casting them to the table's types."""
    fields = spark.table(name).schema.fields
    if len(fields) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns for the {len(fields)} of {name}")
    df.toDF(*(f.name for f in fields)).select(
        *(F.col(quote_column(f.name)).cast(f.dataType) for f in fields)).write.insertInto(name)


def publish(spark: SparkSession, df: DataFrame, name: str, table_root: str, *,
            partition_by: Sequence[str] = (), fmt: str = "parquet",
            comment: str | None = None, properties: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and repoint the table.

    If the write fails (for instance a quality rule raises), the table keeps
    pointing at its previous version.
    """
    path = write_version(df, table_root, partition_by=partition_by, fmt=fmt)
    point_table(spark, name, path, fmt=fmt, partition_by=partition_by,
                comment=comment, properties=properties)
    return path


def table_location(spark: SparkSession, name: str) -> str:
    """The storage folder of catalog table ``name``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").where("col_name = 'Location'").collect()
    if not rows:
        raise ValueError(f"table {name} has no location")
    return rows[0]["data_type"]


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_external_table(spark: SparkSession, name: str, fmt: str, location: str,
                          schema: str, options: dict[str, str] | None = None) -> None:
    """Declare table ``name`` over the files in ``location`` with a fixed schema.

    Inserts into the table add new files to that folder.
    """
    ddl = f"CREATE TABLE {quote(name)} ({schema}) USING {fmt}"
    if options:
        ddl += " OPTIONS (" + ", ".join(f"{_sql_string(k)} {_sql_string(v)}" for k, v in options.items()) + ")"
    ddl += f" LOCATION '{location}'"
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(ddl)


def insert_values(spark: SparkSession, name: str, values_sql: str, columns: list[str] | None = None) -> None:
    """Append literal rows (``VALUES`` text) to table ``name``; omitted columns are NULL."""
    cols = f" ({', '.join(quote(c) for c in columns)})" if columns else ""
    spark.sql(f"INSERT INTO {quote(name)}{cols} VALUES {values_sql}")
