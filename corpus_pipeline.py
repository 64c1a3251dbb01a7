"""From raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with their columns; the last one returns packed pieces. ``run`` writes each
stage's result to the shared folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import jobs
from rivulet.llm.decontamination import find_passages
from rivulet.llm.line_dedup import without_near_copies
from rivulet.llm.quality_voting import quality_score
from rivulet.llm.simhash_dedup import simhash_groups
from rivulet.llm.staging import temporary_tables, written


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number of their own in ``row_id``, written so that they keep it: ids may be null or repeat."""
    return written(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("document")), "numbered")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select("row_id", F.col("document.text").alias("text"))


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row number is not among the rejected ones."""
    return rows.join(rejected.select("row_id"), "row_id", "left_anti").select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that their labelled neighbours vote for."""
    score = quality_score(spark, jobs.quality_model(docs, jobs.table(spark, tables_dir, "labels")))
    return docs.where(score(F.col("text").cast("string")) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the near-identical lines that stand earlier in the corpus."""
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    return without_near_copies(docs).select(
        *(changed.get(f.name, F.col("document")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies: the smallest id, those without one last."""
    rows = _numbered(docs)
    with temporary_tables(spark) as lasting:
        groups = lasting(simhash_groups(_texts(rows), id_col="row_id").select("row_id", "component_id"), "groups")
    place = F.struct(F.col("document.doc_id").isNull().alias("no_id"), F.col("document.doc_id").alias("doc_id"), "row_id")
    placed = groups.join(rows.select("row_id", place.alias("place")), "row_id")
    best = placed.groupBy("component_id").agg(F.min("place").alias("best"))
    return _without(rows, placed.join(best, "component_id").where("place.row_id <> best.row_id"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    rows = _numbered(docs)
    found = find_passages(_texts(rows), jobs.table(spark, tables_dir, "benchmark"), id_col="row_id")
    return _without(rows, found.where("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1,024 tokens."""
    return jobs.pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
