"""Batch file readers: CSV, JSON, Parquet, Avro and "read by path".

These are thin, typed entry points over ``spark.read`` so that every job reads
files the same way: explicit schemas where the layout is known, strict parsing
where a bad record must abort the load, and format-as-argument readers for
generic ingestion.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_GLOB = re.compile(r"([\[\]{}*?\\])")
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def literal_path(path: str) -> str:
    """``path`` with its brackets and other pattern characters taken as they are."""
    return _GLOB.sub(r"\\\1", path)


def read_table_file(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_csv_header(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """CSV with a header line; every column is text."""
    return spark.read.csv(path, header=True, sep=sep)


def read_csv_infer(spark: SparkSession, path: str | Sequence[str], sep: str = ",",
                   header: bool = True) -> DataFrame:
    """CSV with inferred column types (one extra pass over the data)."""
    return spark.read.csv(path, header=header, inferSchema=True, sep=sep)


def read_csv_strict(spark: SparkSession, path: str | Sequence[str], schema: str | StructType,
                    header: bool = True, sep: str = ",") -> DataFrame:
    """CSV parsed in FAILFAST mode against a declared schema.

    A record with the wrong number of fields or a value that does not fit its
    type raises when the record is parsed.  Column pruning would skip parsing
    unused fields, so callers must consume every column (for example by writing
    the full frame) for the check to cover the whole record.
    """
    return (spark.read.schema(schema)
            .option("header", header).option("sep", sep)
            .option("mode", "FAILFAST").option("enforceSchema", False)
            .csv(path))


def read_files(spark: SparkSession, path: str | Sequence[str], fmt: str,
               options: Mapping[str, object] | None = None,
               schema: str | StructType | None = None,
               empty_schema: str | None = None) -> DataFrame:
    """Read files in the format named by ``fmt`` with reader ``options``.

    ``avro`` maps to the built-in Avro file format class.  When ``path`` does
    not exist and ``empty_schema`` is given, the result is an empty frame of
    that schema instead of an error.
    """
    if empty_schema is not None:
        try:
            return read_files(spark, path, fmt, options, schema)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            return spark.createDataFrame([], empty_schema)
    reader = spark.read.format(AVRO_FORMAT if fmt == "avro" else fmt)
    if options:
        reader = reader.options(**{k: _opt(v) for k, v in options.items()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def path_query(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    """Query files by path with no table, as ``SELECT * FROM fmt.`path```.

    For CSV the columns are positional (``_c0``...) and header lines are data.
    """
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")


def _opt(v: object) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)
