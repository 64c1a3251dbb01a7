"""Song jobs: incremental TSV ingestion -> prepared table -> DJ list.

Raw drops are headerless tab-separated files with a fixed 20-column schema
(no inference).  Each ingestion run drains the files it has not seen (the
stream checkpoint records them) and stops.  The prepared table is replaced
on every run (so a rerun never duplicates) with a declared schema, columns
taken by position and ``year`` widened to DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.columns import cast_by_position
from rivulet.session import scratch_dir
from rivulet.sinks.tables import append_by_position, create_external_table, publish
from rivulet.sources.files import read_table_file
from rivulet.streaming.sources import drain_to_path, file_stream

RAW_SCHEMA = (
    "artist_id STRING, artist_lat DOUBLE, artist_long DOUBLE, artist_location STRING, "
    "artist_name STRING, duration DOUBLE, end_of_fade_in DOUBLE, key INT, key_confidence DOUBLE, "
    "loudness DOUBLE, release STRING, song_hotnes DOUBLE, song_id STRING, start_of_fade_out DOUBLE, "
    "tempo DOUBLE, time_signature DOUBLE, time_signature_confidence DOUBLE, title STRING, year INT, "
    "partial_sequence INT")
PREPARED_SCHEMA = ("artist_id STRING, artist_name STRING, duration DOUBLE, release STRING, tempo DOUBLE, "
                   "time_signature DOUBLE, title STRING, year DOUBLE, processed_time TIMESTAMP")
PREPARED_SOURCE = ["artist_id", "artist_name", "duration", "release", "tempo", "time_signature", "title", "year"]
TSV_OPTIONS = {"sep": "\t", "header": "false"}


def ingest_songs(spark: SparkSession, drops: str, raw: str, state: str) -> None:
    """Append the rows of not-yet-read TSV files under ``drops`` to ``raw``."""
    stream = file_stream(spark, drops, "csv", RAW_SCHEMA, options=TSV_OPTIONS)
    drain_to_path(stream, raw, f"{state}/_checkpoint")


def prepare_songs(spark: SparkSession, raw: DataFrame, root: str, name: str = "prepared_song_data") -> DataFrame:
    """Replace table ``name`` with the prepared rows of ``raw``."""
    selected = raw.select(*PREPARED_SOURCE, F.current_timestamp())
    publish(spark, cast_by_position(selected, PREPARED_SCHEMA), name, root)
    return spark.table(name)


def append_prepared(spark: SparkSession, raw: DataFrame, processed_at: Column, root: str,
                    name: str = "prepared_song_history") -> DataFrame:
    """Append the prepared rows of newly arrived ``raw`` rows to table ``name``, by
    column position; the table is created once, with its declared columns."""
    if not spark.catalog.tableExists(name):
        create_external_table(spark, name, "parquet", root, PREPARED_SCHEMA)
    append_by_position(spark, raw.select(*PREPARED_SOURCE, processed_at), name)
    return spark.table(name)


def dj_list(prepared: DataFrame) -> DataFrame:
    """Songs in four-four time with tempo 100 to 140 (bounds included)."""
    return (prepared.where((F.col("time_signature") == 4) & F.col("tempo").between(100, 140))
            .select("artist_name", "title", "tempo"))


def songs_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared songs from the raw song rows; running twice replaces, not appends."""
    raw = read_table_file(spark, tables_dir, "songs")
    root = scratch_dir(spark, "songs-prepared")
    prepare_songs(spark, raw, root)
    return prepare_songs(spark, raw, root)

