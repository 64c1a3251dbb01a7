"""First-names jobs: raw export -> prepared table -> yearly top names.

The raw table keeps the export as received.  The prepared table renames
``year`` to ``year_of_birth`` and carries two quality rules:

* ``valid_first_name``: the name is present; violations are only counted;
* ``valid_count``: the count is positive; one violation fails the refresh.

A refresh writes new versions of all its tables first and repoints the catalog
only when every write succeeded, so a failing rule leaves the previously
published tables in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.scalar import sanitize_columns
from rivulet.operators.quality import fail_on_violation, observe_rules, quality_report
from rivulet.session import scratch_dir
from rivulet.sinks.tables import point_table, save_new_table, write_version
from rivulet.sources.files import read_csv_infer, read_table_file

COUNTED_RULES = {"valid_first_name": "first_name IS NOT NULL"}
FAILING_RULES = {"valid_count": "count > 0"}
NAME_COUNTS_SCHEMA = "year INT, first_name STRING, county STRING, sex STRING, count INT"


def prepare_names(raw: DataFrame) -> DataFrame:
    """Prepared rows: ``year_of_birth``, ``first_name``, ``count``."""
    return raw.select(F.col("year").alias("year_of_birth"), "first_name", "count")


def top_names(prepared: DataFrame, year: int, k: int = 10) -> DataFrame:
    """The ``k`` names with the highest total count in ``year``.

    Ties break on the name, ascending with NULL last, so the result is
    deterministic.  Spark plans the sort + limit as a per-task top-k merged on
    one task (``TakeOrderedAndProject``), never a full sort.
    """
    return (prepared.where(F.col("year_of_birth") == F.lit(year))
            .groupBy("first_name").agg(F.sum("count").alias("total_count"))
            .orderBy(F.desc("total_count"), F.asc_nulls_last("first_name"))
            .limit(k))


def yearly_totals(prepared: DataFrame) -> DataFrame:
    """Per year and sex: the summed count and the number of distinct names."""
    return (prepared.groupBy(F.col("year_of_birth").alias("year"), "sex")
            .agg(F.sum("count").alias("total_count"),
                 F.countDistinct("first_name").alias("distinct_names")))


def refresh_names_tables(spark: SparkSession, raw: DataFrame, root: str, *,
                         year: int = 2021, k: int = 10,
                         prefix: str = "names") -> dict[str, object]:
    """Refresh ``<prefix>_raw``, ``<prefix>_prepared`` and ``<prefix>_top``.

    Returns the table names and the counted rule metrics.  Raises if
    ``valid_count`` is violated; the catalog is then left unchanged.
    """
    raw_path = write_version(raw, f"{root}/raw")
    prepared = prepare_names(spark.read.parquet(raw_path))
    prepared, obs = observe_rules(prepared, COUNTED_RULES, name=f"{prefix}_rules")
    prepared_path = write_version(fail_on_violation(prepared, FAILING_RULES), f"{root}/prepared")
    top_path = write_version(top_names(spark.read.parquet(prepared_path), year, k), f"{root}/top")
    names = {"raw": f"{prefix}_raw", "prepared": f"{prefix}_prepared", "top": f"{prefix}_top"}
    point_table(spark, names["raw"], raw_path)
    point_table(spark, names["prepared"], prepared_path)
    point_table(spark, names["top"], top_path)
    counted = obs.get
    names["metrics"] = {r: (counted[f"{r}.passed"], counted[f"{r}.failed"]) for r in COUNTED_RULES}
    return names


def publish_prepared_checked(spark: SparkSession, raw: DataFrame, root: str,
                             name: str = "names_prepared_checked") -> DataFrame:
    """Publish the prepared table only if every count is positive."""
    path = write_version(fail_on_violation(prepare_names(raw), FAILING_RULES), f"{root}/prepared")
    point_table(spark, name, path)
    return spark.table(name)


def import_names(spark: SparkSession, csv_folder: str, root: str, name: str = "names_import") -> None:
    """Save the CSV export, with types inferred from it and underscores in column
    names, as a table that must not exist yet."""
    save_new_table(spark, sanitize_columns(read_csv_infer(spark, csv_folder)), name, root)


# Jobs over a folder of input tables (``<tables_dir>/name_counts.parquet``).

def names_top_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten first names of 2021, through raw, prepared and summary tables."""
    raw = read_table_file(spark, tables_dir, "name_counts")
    names = refresh_names_tables(spark, raw, scratch_dir(spark, "names"), year=2021, k=10)
    return spark.table(names["top"])


def names_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass and fail counts of both name rules; no row is dropped."""
    prepared = prepare_names(read_table_file(spark, tables_dir, "name_counts"))
    return quality_report(prepared, {**COUNTED_RULES, **FAILING_RULES})


def names_prepared_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared names, published only when ``valid_count`` holds for all rows."""
    raw = read_table_file(spark, tables_dir, "name_counts")
    return publish_prepared_checked(spark, raw, scratch_dir(spark, "names-checked"))


def names_yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed counts and distinct names per year and sex."""
    raw = read_table_file(spark, tables_dir, "name_counts")
    return yearly_totals(raw.select(F.col("year").alias("year_of_birth"), "first_name", "sex", "count"))


# Reference SQL (DuckDB, input tables registered as views under their names)
# stating what each job returns; the tests compare the jobs with it.

NAMES_TOP_TEN_SQL = """
SELECT first_name, CAST(sum("count") AS BIGINT) AS total_count
FROM name_counts WHERE year = 2021
GROUP BY first_name
ORDER BY total_count DESC, first_name ASC NULLS LAST
LIMIT 10
"""

NAMES_QUALITY_REPORT_SQL = """
SELECT 'valid_first_name' AS rule,
       CAST(count(*) FILTER (WHERE first_name IS NOT NULL) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS failed
FROM name_counts
UNION ALL
SELECT 'valid_count',
       CAST(count(*) FILTER (WHERE coalesce("count" > 0, false)) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT coalesce("count" > 0, false)) AS BIGINT)
FROM name_counts
"""

NAMES_PREPARED_SQL = """
SELECT year AS year_of_birth, first_name, "count" FROM name_counts
"""

NAMES_YEARLY_TOTALS_SQL = """
SELECT year, sex, CAST(sum("count") AS BIGINT) AS total_count,
       CAST(count(DISTINCT first_name) AS BIGINT) AS distinct_names
FROM name_counts GROUP BY year, sex
"""
