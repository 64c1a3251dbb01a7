"""User dimension jobs over a change feed of users.

The feed has ``userId``, ``name``, ``city``, ``operation`` (INSERT, UPDATE,
DELETE, TRUNCATE), a global ``sequenceNum`` and delivery metadata
(``batch_id``, ``arrived_at``).  Delivery metadata never defines a change, so
replays in later batches collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.cdc import apply_changes, scd1_batch_metrics, version_as_changes
from rivulet.session import scratch_dir
from rivulet.sinks.tables import publish
from rivulet.sources.files import read_table_file
from rivulet.streaming.cdc import IncrementalDimension

KEYS = ["userId"]
SEQUENCE = "sequenceNum"
PAYLOAD = ["name", "city"]
DELIVERY_COLUMNS = ["batch_id", "arrived_at"]
DELETE_WHEN = "operation = 'DELETE'"
TRUNCATE_WHEN = "operation = 'TRUNCATE'"

# Sequence point of the as-of lookup and the manually inserted version.
AS_OF_SEQUENCE = 171059000000000000
MANUAL_VERSION = {"userId": 500000000000007, "name": "Manual Entry", "city": "Nowhere"}
MANUAL_START = 170900000000000000
MANUAL_END = 170910000000000000


def changes_only(feed: DataFrame) -> DataFrame:
    """The feed without delivery metadata."""
    return feed.drop(*DELIVERY_COLUMNS)


def scd1(feed: DataFrame) -> DataFrame:
    """Type 1 users: latest change wins, deletes remove, truncates clear."""
    return apply_changes(changes_only(feed), KEYS, SEQUENCE, delete_when=DELETE_WHEN,
                         truncate_when=TRUNCATE_WHEN, except_columns=["operation"], scd_type=1)


def daily_dimension(spark: SparkSession, root: str) -> IncrementalDimension:
    """The type 1 users kept under ``root``; every update records the UTC date on which its changes arrived."""
    arrived = F.to_date(F.to_utc_timestamp("arrived_at", F.current_timezone()))
    return IncrementalDimension(spark, root, KEYS, SEQUENCE, payload=PAYLOAD, delete_when=DELETE_WHEN, truncate_when=TRUNCATE_WHEN,
                                delivery=DELIVERY_COLUMNS, describe={"update_date": F.max(arrived)})


def scd2(feed: DataFrame, track_columns: list[str] | None = None) -> DataFrame:
    """Type 2 user history (truncate markers are not part of a history)."""
    changes = changes_only(feed).where(F.col("operation") != "TRUNCATE")
    return apply_changes(changes, KEYS, SEQUENCE, delete_when=DELETE_WHEN,
                         except_columns=["operation"], scd_type=2, track_columns=track_columns)


def users_at(feed: DataFrame, sequence: int) -> DataFrame:
    """Each user's version valid at ``sequence``: the latest change up to there, if
    it is no delete.  No history is built, and the bound reaches the scan."""
    changes = changes_only(feed).where((F.col(SEQUENCE) <= sequence) & (F.col("operation") != "TRUNCATE"))
    return apply_changes(changes, KEYS, SEQUENCE, delete_when=DELETE_WHEN, except_columns=["operation"], scd_type=1)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_file(spark, tables_dir, "user_changes")


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    publish(spark, df, name, scratch_dir(spark, name))
    return spark.table(name)


def users_scd1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type 1 user dimension, published as table ``users_scd1``."""
    return _published(spark, scd1(_feed(spark, tables_dir)), "users_scd1")


def users_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every user with its validity range."""
    return _published(spark, scd2(_feed(spark, tables_dir)), "users_scd2")


def users_scd2_city_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User history that opens a version only when the city changes."""
    return _published(spark, scd2(_feed(spark, tables_dir), ["city"]), "users_scd2_city")


def users_cdc_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows upserted and deleted in the type 1 dimension by each delivery batch."""
    feed = _feed(spark, tables_dir)
    return scd1_batch_metrics(feed.drop("arrived_at"), KEYS, SEQUENCE, "batch_id", PAYLOAD,
                              delete_when=DELETE_WHEN, truncate_when=TRUNCATE_WHEN)


def users_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's version valid at sequence ``AS_OF_SEQUENCE``."""
    return users_at(_feed(spark, tables_dir), AS_OF_SEQUENCE)


def users_current_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current users per city (exact text; NULL cities form one group)."""
    return scd1(_feed(spark, tables_dir)).groupBy("city").agg(F.count(F.lit(1)).alias("users"))


def users_scd2_insert_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with one manually inserted version of explicit bounds."""
    feed = changes_only(_feed(spark, tables_dir))
    extra = version_as_changes(spark, feed, MANUAL_VERSION, sequence_by=SEQUENCE,
                               operation_col="operation", start=MANUAL_START, end=MANUAL_END)
    changes = feed.unionByName(extra).where(F.col("operation") != "TRUNCATE")
    return apply_changes(changes, KEYS, SEQUENCE, delete_when=DELETE_WHEN,
                         except_columns=["operation"], scd_type=2)


# Reference SQL (DuckDB, input tables registered as views under their names).

USERS_SCD1_SQL = """
WITH c AS (SELECT DISTINCT userId, name, city, operation, sequenceNum FROM user_changes),
t AS (SELECT max(sequenceNum) AS t FROM c WHERE operation = 'TRUNCATE'),
k AS (SELECT * FROM c WHERE operation <> 'TRUNCATE'
      AND ((SELECT t FROM t) IS NULL OR sequenceNum > (SELECT t FROM t))),
w AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY sequenceNum DESC) AS rn FROM k)
SELECT userId, name, city FROM w WHERE rn = 1 AND operation <> 'DELETE'
"""

USERS_SCD2_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT userId, name, city, operation, sequenceNum
           FROM user_changes WHERE operation <> 'TRUNCATE'),
v AS (SELECT *, lead(sequenceNum) OVER (PARTITION BY userId ORDER BY sequenceNum) AS e FROM c)
SELECT userId, name, city, sequenceNum AS __START_AT, e AS __END_AT
FROM v WHERE operation <> 'DELETE'
"""

USERS_SCD2_CITY_TRACKED_SQL = """
WITH c AS (SELECT DISTINCT userId, name, city, operation, sequenceNum
           FROM user_changes WHERE operation <> 'TRUNCATE'),
s AS (SELECT *,
        lag(operation) OVER w AS prev_op, lag(city) OVER w AS prev_city,
        lead(sequenceNum) OVER w AS next_seq
      FROM c WINDOW w AS (PARTITION BY userId ORDER BY sequenceNum)),
o AS (SELECT *, operation <> 'DELETE' AND (prev_op IS NULL OR prev_op = 'DELETE'
                OR city IS DISTINCT FROM prev_city) AS opens FROM s),
v AS (SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END)
                OVER (PARTITION BY userId ORDER BY sequenceNum) AS version FROM o)
SELECT userId,
       arg_max_null(name, sequenceNum) AS name,
       arg_min_null(city, sequenceNum) AS city,
       min(sequenceNum) AS __START_AT,
       arg_max_null(next_seq, sequenceNum) AS __END_AT
FROM v WHERE operation <> 'DELETE' AND version > 0
GROUP BY userId, version
"""

USERS_CDC_BATCH_METRICS_SQL = """
WITH b AS (SELECT DISTINCT batch_id AS b FROM user_changes),
bp AS (SELECT b, coalesce(lag(b) OVER (ORDER BY b), 0) AS p FROM b),
c AS (SELECT DISTINCT userId, name, city, operation, sequenceNum, batch_id FROM user_changes),
cb AS (SELECT bb.b, c.* FROM (SELECT b FROM b UNION ALL SELECT 0) bb JOIN c ON c.batch_id <= bb.b),
tr AS (SELECT b, max(sequenceNum) AS t FROM cb WHERE operation = 'TRUNCATE' GROUP BY b),
kept AS (SELECT cb.* FROM cb LEFT JOIN tr USING (b)
         WHERE cb.operation <> 'TRUNCATE' AND (tr.t IS NULL OR cb.sequenceNum > tr.t)),
win AS (SELECT *, row_number() OVER (PARTITION BY b, userId ORDER BY sequenceNum DESC) AS rn FROM kept),
st AS (SELECT b, userId, name, city FROM win WHERE rn = 1 AND operation <> 'DELETE'),
cur AS (SELECT bp.b, st.userId, st.name, st.city FROM bp JOIN st ON st.b = bp.b),
prev AS (SELECT bp.b, st.userId, st.name, st.city FROM bp JOIN st ON st.b = bp.p)
SELECT CAST(bp.b AS INTEGER) AS batch_id,
  CAST((SELECT count(*) FROM cur WHERE cur.b = bp.b AND NOT EXISTS (
      SELECT 1 FROM prev WHERE prev.b = bp.b AND prev.userId IS NOT DISTINCT FROM cur.userId
        AND prev.name IS NOT DISTINCT FROM cur.name
        AND prev.city IS NOT DISTINCT FROM cur.city)) AS BIGINT) AS num_upserted_rows,
  CAST((SELECT count(*) FROM prev WHERE prev.b = bp.b AND NOT EXISTS (
      SELECT 1 FROM cur WHERE cur.b = bp.b AND cur.userId IS NOT DISTINCT FROM prev.userId)) AS BIGINT) AS num_deleted_rows
FROM bp
"""

USERS_AS_OF_SQL = f"""
WITH h AS ({USERS_SCD2_HISTORY_SQL})
SELECT userId, name, city FROM h
WHERE __START_AT <= {AS_OF_SEQUENCE} AND (__END_AT IS NULL OR __END_AT > {AS_OF_SEQUENCE})
"""

USERS_CURRENT_BY_CITY_SQL = f"""
WITH d AS ({USERS_SCD1_SQL})
SELECT city, CAST(count(*) AS BIGINT) AS users FROM d GROUP BY city
"""

USERS_SCD2_INSERT_VERSION_SQL = f"""
WITH c AS (
  SELECT DISTINCT userId, name, city, operation, sequenceNum
  FROM user_changes WHERE operation <> 'TRUNCATE'
  UNION ALL SELECT {MANUAL_VERSION['userId']}, '{MANUAL_VERSION['name']}', '{MANUAL_VERSION['city']}',
                   'INSERT', {MANUAL_START}
  UNION ALL SELECT {MANUAL_VERSION['userId']}, '{MANUAL_VERSION['name']}', '{MANUAL_VERSION['city']}',
                   'DELETE', {MANUAL_END}),
v AS (SELECT *, lead(sequenceNum) OVER (PARTITION BY userId ORDER BY sequenceNum) AS e FROM c)
SELECT userId, name, city, sequenceNum AS __START_AT, e AS __END_AT
FROM v WHERE operation <> 'DELETE'
"""
