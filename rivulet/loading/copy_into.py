"""Idempotent bulk loads ("copy into"): load each source file exactly once.

Target layout (any Hadoop file system)::

    <target>/data/load_id=<id>/part-*.parquet  rows of one load
    <target>/_load_log/part-*.parquet          (load_id, path, phase)

Every load has an id of its own.  It appends its chosen files to the log as
``planned``, writes its folder and then appends a ``committed`` row per file it
loaded.  Readers take each file's rows from the load that committed it first.
So a load that stopped halfway adds nothing and its files are loaded again, and
loads that run at the same time neither lose nor repeat rows: at worst both
read a file.  A file is identified by its path relative to the source root: an
edited file is not loaded again.

Files are chosen by anti-joining the source manifest with the committed
paths.  At most ``max_files_per_load`` paths go to the driver per load; later
loads in the same call take the rest, so nothing is left behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.scalar import is_json_object
from rivulet.sources.files import literal_path, read_files
from rivulet.sources.manifest import decoded_path, file_manifest, relative_to

SOURCE_FILE = "_source_file"
Reader = Callable[[SparkSession, list[str]], DataFrame]


@dataclass
class CopyResult:
    loads: int
    files: int


def _read_or_none(spark: SparkSession, path: str, **options) -> DataFrame | None:
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException:
        return None


def read_target(spark: SparkSession, target: str, empty_schema: str | None = None) -> DataFrame:
    """The loaded rows (schemas of all loads merged; bookkeeping columns dropped).

    Before any file was loaded the target has no schema: an empty frame with
    ``empty_schema`` is returned if given, else an error is raised.
    """
    df = _read_or_none(spark, f"{target}/data", mergeSchema="true")
    if df is None:
        if empty_schema is not None:
            return spark.createDataFrame([], empty_schema)
        raise ValueError(f"nothing has been loaded into {target}")
    log = _read_or_none(spark, f"{target}/_load_log")
    if log is None:
        return df.drop("load_id", SOURCE_FILE).limit(0)
    first = (log.where("phase = 'committed'").groupBy("path")
             .agg(F.min_by("load_id", F.struct("logged_at", "load_id")).alias("_first")))
    return df.join(first.select(F.col("path").alias("_path"), "_first"),
                   (F.col(SOURCE_FILE) == F.col("_path")) & (F.col("load_id") == F.col("_first")), "left_semi").drop("load_id", SOURCE_FILE)


def loaded_paths(spark: SparkSession, target: str) -> DataFrame:
    """Relative paths of the files committed as loaded."""
    log = _read_or_none(spark, f"{target}/_load_log")
    if log is None:
        return spark.createDataFrame([], "path STRING")
    return log.where("phase = 'committed'").select("path").distinct()


def _append_log(spark: SparkSession, target: str, load_id: int, paths: DataFrame, phase: str) -> None:
    (paths.select(F.lit(load_id).cast("long").alias("load_id"), F.col("path"),
                  F.lit(phase).alias("phase"), F.current_timestamp().alias("logged_at"))
     .write.mode("append").parquet(f"{target}/_load_log"))


def read_json_objects(spark: SparkSession, paths: list[str], options: Mapping[str, object],
                      schema: str | None = None) -> DataFrame:
    """Rows of JSON-lines files; lines that are not one JSON object (arrays,
    scalars, cut-off or corrupt text) are left out."""
    parsed = schema or read_files(spark, paths, "json", {**options, "mode": "DROPMALFORMED"}).schema
    lines = read_files(spark, paths, "text", {k: v for k, v in options.items() if k != "mode"})
    return (lines.where(is_json_object("value"))
            .select(F.from_json("value", parsed).alias("_object"),
                    decoded_path(F.col("_metadata.file_path")).alias(SOURCE_FILE))
            .select("_object.*", SOURCE_FILE))


def copy_into(spark: SparkSession, target: str, source: str, fmt: str, *,
              pattern: str | None = None, files: Sequence[str] | None = None,
              name_glob: str | None = None,
              format_options: Mapping[str, object] | None = None,
              schema: str | None = None,
              reader: Reader | None = None,
              where: str | None = None, select: Sequence[str] | None = None,
              merge_schema: bool = False, skip_corrupt: bool = False,
              max_files_per_load: int = 10_000,
              on_data_written: Callable[[int], None] | None = None) -> CopyResult:
    """Load the not-yet-loaded files under ``source`` into ``target``.

    ``pattern`` is a glob relative to ``source``; ``files`` an explicit list
    of relative paths; ``name_glob`` filters file names.  ``reader`` replaces
    the default ``format``/``format_options`` reader.  ``where`` filters and
    ``select`` projects (SQL expressions) each file's rows before the append.
    With ``merge_schema`` new columns widen the target (NULL in older rows);
    existing columns always keep the target's type.  With ``skip_corrupt``
    unreadable files are skipped and stay eligible for a later load; it needs a
    ``schema``, since a load may find corrupt files only.  JSON read with mode
    ``DROPMALFORMED`` gives rows for JSON objects alone.
    """
    options = dict(format_options or {})
    if skip_corrupt:
        if schema is None and reader is None:
            raise ValueError("skip_corrupt needs a declared schema")
        options["ignoreCorruptFiles"] = "true"
    if reader is not None:
        read = reader
    elif fmt == "json" and str(options.get("mode", "")).upper() == "DROPMALFORMED":
        def read(s, paths):
            return read_json_objects(s, paths, options, schema)
    else:
        def read(s, paths):
            return read_files(s, paths, fmt, options, schema=schema)

    def load(load_id: int, full_paths: list[str], root_paths: DataFrame) -> int:
        df = read(spark, [literal_path(p) for p in full_paths])
        if SOURCE_FILE not in df.columns:
            df = df.withColumn(SOURCE_FILE, decoded_path(F.col("_metadata.file_path")))
        if where:
            df = df.where(where)
        if select:
            df = df.selectExpr(*select, SOURCE_FILE)
        df = df.withColumn(SOURCE_FILE, relative_to(F.col(SOURCE_FILE), source))
        df = _align(spark, target, df, merge_schema)
        df.write.mode("overwrite").parquet(f"{target}/data/load_id={load_id}")
        if on_data_written:
            on_data_written(load_id)
        if skip_corrupt:
            got = (spark.read.parquet(f"{target}/data/load_id={load_id}")
                   .select(F.col(SOURCE_FILE).alias("path")).distinct())
            committed = root_paths.join(got, "path", "left_semi")
        else:
            committed = root_paths
        _append_log(spark, target, load_id, committed, "committed")
        return len(full_paths)

    candidates = file_manifest(spark, source, glob=pattern, name_glob=name_glob)
    if files is not None:
        candidates = candidates.where(F.col("path").isin(list(files)))
    loads, nfiles, own_ids = 0, 0, []
    while True:
        # Committed files, plus files already tried by this call (a skipped
        # corrupt file stays eligible for later calls, not for this one).
        done = loaded_paths(spark, target)
        if own_ids:
            tried = (spark.read.parquet(f"{target}/_load_log")
                     .where(F.col("load_id").isin(own_ids) & (F.col("phase") == "planned")).select("path"))
            done = done.unionByName(tried)
        batch = (candidates.join(done, "path", "left_anti")
                 .orderBy("path").limit(max_files_per_load).select("path", "full_path").collect())
        if not batch:
            break
        chosen = spark.createDataFrame([(b["path"],) for b in batch], "path STRING")
        own_ids.append(uuid.uuid4().int >> 66)
        _append_log(spark, target, own_ids[-1], chosen, "planned")
        nfiles += load(own_ids[-1], [b["full_path"] for b in batch], chosen)
        loads += 1
    return CopyResult(loads, nfiles)


def _align(spark: SparkSession, target: str, df: DataFrame, merge_schema: bool) -> DataFrame:
    """Cast columns the target already has to its types; new columns need
    ``merge_schema``."""
    existing = _read_or_none(spark, f"{target}/data", mergeSchema="true")
    if existing is None:
        return df
    types = {f.name: f.dataType for f in existing.schema.fields if f.name not in ("load_id",)}
    new_cols = [c for c in df.columns if c not in types]
    if new_cols and not merge_schema:
        raise ValueError(f"new columns {new_cols} need merge_schema=True")
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
