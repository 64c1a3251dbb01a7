"""Bronze -> silver -> gold over landed JSON event files.

* bronze: every line of new ``*.json`` files, with a schema inferred once and
  stored, tagged with the source file and processing time; lines that are not
  JSON objects keep a row with NULL fields and their text in ``_corrupt_record``;
* silver: bronze read as a stream of appended rows, keeping rows with a user;
* gold: events per user, recomputed from all of silver and published only
  after the new version is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.functions.scalar import is_json_object, utc_date
from rivulet.operators.columns import conform
from rivulet.sinks.tables import publish
from rivulet.streaming.flows import stored_schema
from rivulet.streaming.sources import drain_to_path, file_reader

CORRUPT = "_corrupt_record"


def bronze_ingest(spark: SparkSession, source: str, bronze: str, state: str) -> None:
    """Ingest new JSON files under ``source`` into the bronze folder."""
    opts = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}

    def infer():
        fields = spark.read.options(**opts, mode="DROPMALFORMED").json(source).schema.fields
        return StructType([f for f in fields if f.name != CORRUPT])

    schema = stored_schema(spark, f"{state}/_schema", infer)
    line, is_object = F.col("value"), is_json_object("value")
    stream = (file_reader(spark, "value STRING").options(**opts).text(source)
              .where(line.rlike(r"\S"))
              .select(F.when(is_object, F.from_json(line, schema)).alias("event"),
                      F.when(~is_object, line).alias(CORRUPT),
                      F.col("_metadata.file_path").alias("source_file"),
                      F.current_timestamp().alias("processing_time"))
              .select("event.*", CORRUPT, "source_file", "processing_time"))
    drain_to_path(stream, bronze, f"{state}/_checkpoint")


def silver_filter(spark: SparkSession, bronze: str, silver: str, state: str) -> None:
    """Append the new bronze rows that carry a user to silver."""
    schema = spark.read.parquet(bronze).schema
    stream = file_reader(spark, schema).parquet(bronze).where(F.col("user_id").isNotNull())
    drain_to_path(stream, silver, f"{state}/_checkpoint")


def gold_user_counts(spark: SparkSession, silver: str, root: str, name: str = "events_gold") -> DataFrame:
    """Publish silver rows per user as table ``name``."""
    counts = spark.read.parquet(silver).groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"))
    publish(spark, counts, name, root)
    return spark.table(name)


def events_by_channel(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day, channel and type; missing or unreadable values form groups of their own."""
    wanted = conform(events, "user_id bigint, event_type string, ts string, channel string")
    return wanted.groupBy(utc_date(F.try_to_timestamp("ts")).alias("day"), "channel", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))
