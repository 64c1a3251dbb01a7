"""Streams that stop and go on: rule counts, new fields and tables that several flows write. All input is made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from rivulet.plans.orders import ORDER_COLUMNS, read_ledger, update_ledger
from rivulet.streaming.checked import CheckedLanding
from rivulet.streaming.evolving import EvolvingTable
from rivulet.streaming.flows import run_flow
from rivulet.streaming.sources import file_stream

RULES = {"has a": "a IS NOT NULL", "positive": "a > 0"}


def test_rules_are_counted_once_a_run(spark, tmp_path):
    stops = []

    def rows(batch):
        if stops:
            raise RuntimeError(stops.pop())
        return batch.withColumn("day", F.col("a") % 2)

    landing = CheckedLanding(spark, str(tmp_path / "landing"), RULES, rows, ["day"])

    def run(*values):
        if values:
            spark.createDataFrame([(v,) for v in values], "a INT").write.mode("append").parquet(str(tmp_path / "in"))
        landing.run(file_stream(spark, str(tmp_path / "in"), "parquet", "a INT"))

    run(1, None, -2)
    run()
    stops.append("stopped")
    with pytest.raises(Exception, match="stopped"):
        run(5, 6)
    run()
    log = {(r["run"], r["rule"]): (r["passed"], r["failed"]) for r in landing.rule_log().collect()}
    assert log == {(1, "has a"): (2, 1), (1, "positive"): (1, 2), (2, "has a"): (0, 0), (2, "positive"): (0, 0),
                   (3, "has a"): (0, 0), (3, "positive"): (0, 0), (4, "has a"): (2, 0), (4, "positive"): (2, 0)}
    assert sorted((r["a"] for r in landing.read().collect()), key=str) == sorted([1, None, -2, 5, 6], key=str)


def test_new_fields_widen_the_table(spark, tmp_path):
    table, source = EvolvingTable(spark, str(tmp_path / "table")), tmp_path / "in"
    source.mkdir()

    def drop(name, *lines):
        (source / name).write_text("\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines))
        table.ingest(str(source))

    drop("1.json", {"id": 1, "note": None}, '[{"id": 9}]', '{"id": 8} x', "")
    assert table.read().columns == ["id"]
    drop("2.json", {"id": 2, "note": "n", "size": 1}, {"id": 3, "where": {"x": 1}})
    drop("3.json", {"id": "four", "size": 1.5})
    drop("4.txt", {"id": 5})
    got = {r["id"]: r for r in table.read().collect()}
    assert set(got) == {"1", "2", "3", "four"}
    assert (got["2"]["note"], got["2"]["size"], got["3"]["where"]["x"], got["four"]["size"], got["1"]["note"]) == ("n", 1.0, 1, 1.5, None)


def test_a_ledger_follows_all_flows(spark, tmp_path):
    target, ledger = str(tmp_path / "orders"), str(tmp_path / "ledger")

    def order(flow, number, amount="1.50"):
        row = spark.createDataFrame([(str(number), "7", "2024-03-01", amount, " new")], ", ".join(f"{c} STRING" for c in ORDER_COLUMNS))
        row.write.mode("append").parquet(str(tmp_path / flow))

    def flow(name, checkpoint="one"):
        stream = file_stream(spark, str(tmp_path / name), "parquet", ", ".join(f"{c} STRING" for c in ORDER_COLUMNS))
        run_flow(stream, target, name, str(tmp_path / f"state-{name}-{checkpoint}"), ORDER_COLUMNS)

    order("north", 1)
    flow("north")
    update_ledger(spark, target, ledger, 1)
    flow("north", "lost")  # repeats the micro-batch as if its checkpoint had not been written
    order("west", 2, "much")
    flow("west")
    update_ledger(spark, target, ledger, 2)
    update_ledger(spark, target, ledger, 3)
    got = [(r["region"], r["order_id"], r["amount"] and float(r["amount"]), r["status"], r["ledger_run"]) for r in read_ledger(spark, ledger).collect()]
    assert sorted(got) == [("north", 1, 1.5, " new", 1), ("west", 2, None, " new", 2)]
