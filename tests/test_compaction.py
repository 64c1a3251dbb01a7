"""Selective compaction of a small table with odd partition values."""

from rivulet.sinks.compaction import compact_partitions
from rivulet.sinks.tables import point_table


def test_only_crowded_partitions_are_rewritten(spark, tmp_path):
    loads = {"a b/c": 6, None: 5, "it's": 2, "d": 4}
    for part, n in loads.items():
        for i in range(n):
            rows = spark.createDataFrame([(i, part), (i, part)], "n INT, part STRING").coalesce(1)
            rows.write.mode("append").partitionBy("part").parquet(f"{tmp_path}/loads")
    point_table(spark, "scattered", f"{tmp_path}/loads", partition_by=["part"])

    def files():
        return {r["f"] for r in spark.table("scattered").selectExpr("_metadata.file_path AS f").distinct().collect()}

    rows, old = sorted(map(str, spark.table("scattered").collect())), files()
    got = {r["value"]: tuple(r)[1:] for r in compact_partitions(spark, "scattered", f"{tmp_path}/new", "part").collect()}
    assert {v: (g[0], g[2]) for v, g in got.items()} == {v: (n, n > 4) for v, n in loads.items()}
    assert all(after < before if rewritten else after == before for before, after, rewritten in got.values())
    assert sorted(map(str, spark.table("scattered").collect())) == rows
    assert len(files() & old) == 6 and len(files()) == sum(g[1] for g in got.values())
    again = compact_partitions(spark, "scattered", f"{tmp_path}/new", "part")
    assert again.where("rewritten").count() == 0
    spark.sql("DROP TABLE scattered")
