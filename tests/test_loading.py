"""Load-once bulk loads, validation and per-file CSV headers on small files."""

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rivulet.loading.copy_into import copy_into, loaded_paths, read_target
from rivulet.functions.scalar import sanitize_columns
from rivulet.sinks.tables import append_by_position, save_new_table
from rivulet.sources.files import AVRO_FORMAT, read_csv_infer, read_csv_strict
from rivulet.sources.manifest import file_manifest
from rivulet.streaming.flows import csv_header_stream, read_flows, run_flow


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text if isinstance(text, bytes) else text.encode())


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="run-")
    write(root, "src/a.json", '{"u": "x", "p": 1}\n{"u": "y", "p": 2}\n[1, 2]\n')
    write(root, "src/sub dir/b 1.json", '{"u": "z", "p": 3}\r\n\n')
    write(root, "src/empty.json", "")
    write(root, "src/_SUCCESS-1", "")
    write(root, "src/c.json.tmp", '{"u": "t", "p": 9}\n')
    return root


def test_manifest_skips_empty_and_markers(spark, landing):
    got = sorted(r["path"] for r in file_manifest(spark, f"{landing}/src").collect())
    assert got == ["a.json", "c.json.tmp", "sub dir/b 1.json"]


def test_copy_into_loads_each_file_once(spark, landing):
    target = f"{landing}/target"
    args = dict(name_glob="*.json", format_options={"mode": "DROPMALFORMED"})
    copy_into(spark, target, f"{landing}/src", "json", **args)
    copy_into(spark, target, f"{landing}/src", "json", **args)
    assert sorted(tuple(r) for r in read_target(spark, target).select("u", "p").collect()) == [
        ("x", 1), ("y", 2), ("z", 3)]
    write(landing, "src/d.json", '{"u": "w", "p": 4, "extra": true}\n')
    with pytest.raises(ValueError):
        copy_into(spark, target, f"{landing}/src", "json", **args)
    copy_into(spark, target, f"{landing}/src", "json", merge_schema=True, **args)
    got = sorted(tuple(r) for r in read_target(spark, target).select("u", "p", "extra").collect())
    assert got == [("w", 4, True), ("x", 1, None), ("y", 2, None), ("z", 3, None)]


def test_crash_between_data_and_bookkeeping_adds_no_duplicate(spark, landing):
    target = f"{landing}/target2"

    def crash(load_id):
        raise RuntimeError("stopped after the data write")

    with pytest.raises(RuntimeError):
        copy_into(spark, target, f"{landing}/src", "json", name_glob="*.json", on_data_written=crash)
    copy_into(spark, target, f"{landing}/src", "json", name_glob="*.json")
    copy_into(spark, target, f"{landing}/src", "json", name_glob="*.json")
    assert read_target(spark, target).where("u IS NOT NULL").count() == 3
    assert loaded_paths(spark, target).count() == 2


def test_loads_at_once_neither_lose_nor_repeat_rows(spark, landing):
    target, args = f"{landing}/target3", dict(name_glob="*.json", format_options={"mode": "DROPMALFORMED"})

    def meanwhile(load_id):  # a whole second load runs between the first one's data and its commit
        copy_into(spark, target, f"{landing}/src", "json", **args)

    copy_into(spark, target, f"{landing}/src", "json", on_data_written=meanwhile, **args)
    assert sorted(r["u"] for r in read_target(spark, target).collect()) == ["x", "y", "z"]
    assert copy_into(spark, target, f"{landing}/src", "json", **args).files == 0


def test_corrupt_files_stay_eligible_and_load_once_when_repaired(spark, landing):
    source, target = f"{landing}/avro", f"{landing}/avro-target"
    args = dict(schema="v INT", skip_corrupt=True, name_glob="*.avro")
    write(landing, "avro/1.avro", b"not an avro file")  # deliberately corrupt
    for _ in range(2):
        copy_into(spark, target, source, "avro", **args)
        assert read_target(spark, target, "v INT").count() == 0 and loaded_paths(spark, target).count() == 0
    spark.createDataFrame([(5,)], "v INT").coalesce(1).write.format(AVRO_FORMAT).save(f"{landing}/good")
    (good,) = [f for f in os.listdir(f"{landing}/good") if f.endswith(".avro")]
    with open(f"{landing}/good/{good}", "rb") as repaired:
        write(landing, "avro/1.avro", repaired.read())
    crc = f"{source}/.1.avro.crc"
    assert not os.path.exists(crc)
    for _ in range(2):
        copy_into(spark, target, source, "avro", **args)
    assert [r["v"] for r in read_target(spark, target).collect()] == [5]


def test_late_older_files_are_read_once(spark, landing):
    def run():
        stream = csv_header_stream(spark, f"{landing}/drops", f"{landing}/state/_schema")
        run_flow(stream, f"{landing}/flows", "north", f"{landing}/state/_checkpoint", ["id"])
        return sorted(r["id"] for r in read_flows(spark, f"{landing}/flows", ["id"]).collect())

    write(landing, "drops/new.csv", "id\n1\n")
    assert run() == ["1"]
    write(landing, "drops/old.csv", "id\n2\n")
    os.utime(f"{landing}/drops/old.csv", (1_600_000_000, 1_600_000_000))
    assert run() == ["1", "2"]
    assert run() == ["1", "2"]


def test_strict_csv_aborts_on_a_bad_record(spark, landing):
    for name, record in (("short", "1"), ("long", "1,a,b"), ("mistyped", "x,a")):
        write(landing, f"strict/{name}.csv", f"n,t\n2,b\n{record}\n")
        with pytest.raises((PySparkException, Py4JJavaError)):
            read_csv_strict(spark, f"{landing}/strict/{name}.csv", "n INT, t STRING").collect()


def test_new_tables_are_not_overwritten_and_appends_go_by_position(spark, landing):
    write(landing, "types/a.csv", "Some Number,t\n1,x\n")
    df = sanitize_columns(read_csv_infer(spark, f"{landing}/types"))
    save_new_table(spark, df, "typed_numbers", f"{landing}/tables")
    assert spark.table("typed_numbers").dtypes == [("Some_Number", "int"), ("t", "string")]
    with pytest.raises(ValueError):
        save_new_table(spark, df, "typed_numbers", f"{landing}/tables")
    append_by_position(spark, spark.createDataFrame([("2", 5)], "anything STRING, other INT"), "typed_numbers")
    assert sorted(map(tuple, spark.table("typed_numbers").collect())) == [(1, "x"), (2, "5")]
    spark.sql("DROP TABLE typed_numbers")
