"""Change capture on a small feed made up for these tests (members of a rowing club)."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from rivulet.operators.cdc import apply_changes, as_of, scd1_batch_metrics
from rivulet.plans.users import users_at
from rivulet.streaming.cdc import IncrementalDimension

SCHEMA = "userId BIGINT, name STRING, city STRING, operation STRING, sequenceNum BIGINT, batch INT"
FEED = [
    (7, "Odile", "Pier 1", "INSERT", 10, 1),
    (8, "Bram", "Pier 2", "INSERT", 20, 1),
    (7, "Odile", "Pier 3", "UPDATE", 40, 2),
    (None, "Guest", "Pier 1", "INSERT", 15, 2),
    (8, None, None, "DELETE", 50, 2),
    (7, "Odile K.", "Pier 1", "UPDATE", 30, 3),
    (9, "Sunniva", None, "INSERT", 60, 3),
    (8, "Bram", "Pier 9", "UPDATE", 45, 4),
]
TRUNCATE = (None, None, None, "TRUNCATE", 35, 5)
ARGS = dict(delete_when="operation = 'DELETE'", except_columns=["operation"])
CURRENT = [(None, "Guest", "Pier 1"), (7, "Odile", "Pier 3"), (9, "Sunniva", None)]
HISTORY = [
    (None, "Guest", "Pier 1", 15, None),
    (7, "Odile", "Pier 1", 10, 30), (7, "Odile K.", "Pier 1", 30, 40), (7, "Odile", "Pier 3", 40, None),
    (8, "Bram", "Pier 2", 20, 45), (8, "Bram", "Pier 9", 45, 50), (9, "Sunniva", None, 60, None)]


def feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).drop("batch")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_type1(spark):
    got = apply_changes(feed(spark, FEED), ["userId"], "sequenceNum", scd_type=1, **ARGS)
    assert rows(got) == sorted(CURRENT, key=str)


def test_type1_truncate(spark):
    got = apply_changes(feed(spark, FEED + [TRUNCATE]), ["userId"], "sequenceNum", scd_type="1",
                        truncate_when="operation = 'TRUNCATE'", **ARGS)
    assert rows(got) == sorted(CURRENT[1:], key=str)


def test_type1_ignores_order_and_replays(spark):
    shuffled = FEED + FEED[:3]
    random.Random(7).shuffle(shuffled)
    got = apply_changes(feed(spark, shuffled), ["userId"], "sequenceNum", scd_type=1, **ARGS)
    assert rows(got) == sorted(CURRENT, key=str)


def test_type2_history_and_lookups(spark):
    got = apply_changes(feed(spark, FEED), ["userId"], "sequenceNum", scd_type=2, **ARGS)
    assert rows(got) == sorted(HISTORY, key=str)
    for point in (5, 30, 49, 50):
        valid = [r[:3] for r in HISTORY if r[3] <= point and (r[4] is None or r[4] > point)]
        assert rows(as_of(got, point, ["userId"], ["name", "city"])) == sorted(valid, key=str)
        assert rows(users_at(feed(spark, FEED), point)) == sorted(valid, key=str)


def tracked_versions(changes):
    """The versions of one key by walking its changes, as (name, city, start, end)."""
    done, version = [], None
    for seq, op, name, city in sorted(changes):
        if version and (op == "DELETE" or city != version[1]):
            done.append((*version, seq))
            version = None
        if op != "DELETE":
            version = (name, city, seq) if version is None else (name, *version[1:])
    return done + ([(*version, None)] if version else [])


def many_changes():
    """Random changes of which one key has most, with replays."""
    rng = random.Random(11)
    made = []
    for key, n in [(7, 1500), (None, 20), *((100 + k, 5) for k in range(30))]:
        for seq in rng.sample(range(1, 100_000), n):
            gone = seq % 13 == 0
            made.append((key, None if gone else f"n{seq}", None if gone else rng.choice(["a", "b", None]),
                         "DELETE" if gone else "UPDATE", seq, seq % 3))
    return made + made[:40]


def by_key(changes):
    found = {}
    for key, name, city, op, seq, _ in set(changes):
        found.setdefault(key, []).append((seq, op, name, city))
    return found


def test_type2_tracked_city_with_one_dominant_key(spark):
    changes = many_changes()
    want = [(k, *v) for k, own in by_key(changes).items() for v in tracked_versions([(s, o, n, c) for s, o, n, c in own])]
    got = apply_changes(feed(spark, changes), ["userId"], "sequenceNum", scd_type=2, track_columns=["city"], **ARGS)
    assert rows(got) == sorted(want, key=str)


@pytest.mark.parametrize("kind", [dict(scd_type=1, truncate_when="operation = 'TRUNCATE'"), dict(scd_type=2),
                                  dict(scd_type=2, track_columns=["city"])])
def test_every_micro_batch_equals_the_batch_result(spark, tmp_path, kind):
    changes = FEED + ([TRUNCATE] if kind["scd_type"] == 1 else [])
    dim = IncrementalDimension(spark, str(tmp_path), ["userId"], "sequenceNum", payload=["name", "city"],
                               delete_when="operation = 'DELETE'", buckets=4, merge_every=2, **kind)
    for epoch in range(1, max(r[5] for r in changes) + 1):
        for _ in range(1 + (epoch == 3)):  # one micro-batch is replayed
            dim.apply_batch(feed(spark, [r for r in changes if r[5] == epoch]), epoch)
        so_far = feed(spark, [r for r in changes if r[5] <= epoch])
        assert rows(dim.read()) == rows(apply_changes(so_far, ["userId"], "sequenceNum", **kind, **ARGS))


@pytest.mark.parametrize("bad", [(7, "Other", "Pier 1", "UPDATE", 10, 1), (7, "Odile", "Pier 1", "UPDATE", None, 1)])
def test_conflicts_fail(spark, bad):
    df = apply_changes(feed(spark, FEED + [bad]), ["userId"], "sequenceNum", scd_type=1, **ARGS)
    with pytest.raises((CapturedException, PySparkException)):
        df.collect()


def metrics(changes):
    """Upserted and deleted keys of each batch, from the type 1 state before and after it."""
    counts, before = [], {}
    for batch in sorted({r[5] for r in changes}):
        seen = [r for r in changes if r[5] <= batch]
        cleared = max((r[4] for r in seen if r[3] == "TRUNCATE"), default=0)
        last = {}
        for r in sorted((r for r in seen if r[3] != "TRUNCATE" and r[4] > cleared), key=lambda r: r[4]):
            last[r[0]] = r
        state = {k: r[1:3] for k, r in last.items() if r[3] != "DELETE"}
        counts.append((batch, sum(before.get(k) != v for k, v in state.items()), len(before.keys() - state.keys())))
        before = state
    return counts


@pytest.mark.parametrize("extra", [[], [TRUNCATE], [(None, None, None, "TRUNCATE", 70, 5), (7, "Odile", "Pier 4", "INSERT", 80, 6),
                                                    (None, None, None, "TRUNCATE", 65, 7), (None, None, None, "TRUNCATE", 90, 9)]])
def test_batch_metrics(spark, extra):
    changes = FEED + extra
    got = scd1_batch_metrics(spark.createDataFrame(changes, SCHEMA), ["userId"], "sequenceNum", "batch", ["name", "city"],
                             delete_when="operation = 'DELETE'", truncate_when="operation = 'TRUNCATE'")
    assert rows(got) == metrics(changes)


def test_updates_are_counted_merged_and_checked(spark, tmp_path):
    changes = FEED + [(None, None, None, "TRUNCATE", 35, 5), (7, "Odile", "Pier 3", "UPDATE", 90, 6),
                      (9, "Sunniva", "Pier 2", "UPDATE", 91, 6), (None, None, None, "TRUNCATE", 95, 7), (4, "Late", None, "INSERT", 94, 8)]
    dim = IncrementalDimension(spark, str(tmp_path), ["userId"], "sequenceNum", payload=["name", "city"], delete_when="operation = 'DELETE'",
                               truncate_when="operation = 'TRUNCATE'", buckets=4, merge_every=2)
    for epoch in range(1, 9):
        for _ in range(2):  # every micro-batch is replayed
            dim.apply_batch(feed(spark, [r for r in changes if r[5] == epoch]), epoch)
        updates = dim.updates().select("_epoch", "num_upserted_rows", "num_deleted_rows", "table_rows").orderBy("_epoch").collect()
        assert [tuple(u)[:3] for u in updates] == metrics([r for r in changes if r[5] <= epoch])
        assert updates[-1]["table_rows"] == dim.read().count()
    kept = sorted(int(p.name.split("=")[1]) for p in (tmp_path / "rows").glob("_epoch=*"))
    assert kept[0] > 1 and len(list((tmp_path / "merged").iterdir())) <= 2
    with pytest.raises(ValueError):
        dim.apply_batch(feed(spark, FEED[:1]), 3)
    with pytest.raises((CapturedException, PySparkException)):  # differs from a change of the first micro-batch
        dim.apply_batch(feed(spark, [(7, "Other", "Pier 1", "UPDATE", 10, 9)]), 9)


def test_an_update_takes_few_jobs(spark, tmp_path):
    dim = IncrementalDimension(spark, str(tmp_path), ["userId"], "sequenceNum", payload=["name", "city"], delete_when="operation = 'DELETE'",
                               truncate_when="operation = 'TRUNCATE'")
    for epoch in range(1, 4):
        spark.sparkContext.setJobGroup(f"update-{epoch}", "an update")
        dim.apply_batch(feed(spark, [r for r in FEED if r[5] == epoch]), epoch)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"update-{epoch}")) <= 14
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    dim.apply_batch(feed(spark, []), 4)
    assert rows(dim.read()) == sorted(CURRENT, key=str)
    assert [u["table_rows"] for u in dim.updates().orderBy("_epoch").collect()] == [2, 2, 3, 3]
