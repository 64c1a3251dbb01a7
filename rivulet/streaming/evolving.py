"""JSON files as a stream into a table that gains columns when fields appear.

Every micro-batch's lines are searched for fields. New ones widen the stored
schema before the lines are parsed, so no value is lost; earlier rows have NULL
there. Schemas are kept as versions, and the newest one counts.
"""

from __future__ import annotations

import json
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, NullType, StringType, StructField, StructType

from rivulet.functions.scalar import is_json_object
from rivulet.streaming.sources import drain_batches, file_reader


def json_fields(lines: DataFrame) -> StructType:
    """The fields of the JSON objects in column ``value``, with types that all their values fit; found in one aggregation."""
    found = lines.agg(F.expr("schema_of_variant_agg(try_parse_json(value))")).first()[0]
    if not found or not found.startswith("OBJECT<") or found == "OBJECT<>":
        return StructType()
    ddl = re.sub(r"DECIMAL\(\d+, ?\d+\)", "DOUBLE", found.replace("OBJECT<", "STRUCT<").replace("VARIANT", "STRING"))
    fields = StructType.fromDDL(f"found {ddl}")[0].dataType
    # Fields without any value yet have no type; they count once they have one.
    return StructType([StructField(f.name, StringType() if "void" in f.dataType.simpleString() else f.dataType)
                       for f in fields if f.dataType != NullType()])


def _common(known: DataType, found: DataType) -> DataType:
    """A type that holds the values of both."""
    if known == found:
        return known
    return DoubleType() if {known, found} == {LongType(), DoubleType()} else StringType()


class EvolvingTable:
    """``root`` holds the rows under ``data``, schema versions under ``schema`` and the stream's checkpoint."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self) -> list[tuple[int, StructType]]:
        try:
            stored = self.spark.read.schema("value STRING, version INT").json(f"{self.root}/schema").orderBy("version").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [(r["version"], StructType.fromJson(json.loads(r["value"]))) for r in stored]

    def schema(self) -> StructType:
        """The newest schema."""
        versions = self._versions()
        return versions[-1][1] if versions else StructType()

    def widen(self, found: StructType) -> tuple[int, StructType]:
        """Add fields that the stored schema lacks; one whose values no longer fit becomes text. Returns the version too."""
        versions = self._versions()
        number, known = versions[-1] if versions else (0, StructType())
        types = {f.name: f.dataType for f in found}
        wide = StructType([StructField(f.name, _common(f.dataType, types.pop(f.name, f.dataType))) for f in known]
                          + [StructField(name, kind) for name, kind in types.items()])
        if [(f.name, f.dataType) for f in wide] == [(f.name, f.dataType) for f in known]:
            return number, known
        row = self.spark.createDataFrame([(json.dumps(wide.jsonValue()), number + 1)], "value STRING, version INT")
        row.coalesce(1).write.mode("overwrite").json(f"{self.root}/schema/part={number + 1}")
        return number + 1, wide

    def ingest(self, source: str, name_glob: str = "*.json") -> None:
        """Read the new files under ``source``, each once, and stop; lines that are no JSON object are left out."""
        lines = (file_reader(self.spark, "value STRING").option("recursiveFileLookup", "true").option("pathGlobFilter", name_glob)
                 .text(source).where(is_json_object("value")))

        def land(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                version, schema = self.widen(json_fields(batch))
                if version:
                    batch.select(F.from_json("value", schema).alias("row")).select("row.*").write.mode("overwrite").parquet(
                        f"{self.root}/data/version={version}/batch_id={batch_id}")
            finally:
                batch.unpersist()

        drain_batches(lines, land, f"{self.root}/_checkpoint")

    def read(self) -> DataFrame:
        """All rows in the newest schema; values stored under an earlier type are cast."""
        versions = self._versions()
        newest = self.schema()
        result = self.spark.createDataFrame([], newest)
        for number, schema in versions:
            try:
                rows = self.spark.read.schema(schema).parquet(f"{self.root}/data/version={number}")
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue  # the run stopped before it wrote rows
            result = result.union(rows.select(*(
                (F.col(f"`{f.name}`") if f.name in schema.names else F.lit(None)).cast(f.dataType).alias(f.name) for f in newest)))
        return result
