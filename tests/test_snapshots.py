"""History from full snapshots against a comparison of each snapshot with the one before; rows are made up for the tests."""

import random

from rivulet.operators.snapshots import history_from_snapshots

SCHEMA = "day INT, id BIGINT, name STRING, city STRING"


def plain_history(snapshots):
    versions, current = [], {}
    for day, rows in sorted(snapshots.items()):
        for key in list(current):
            if rows.get(key) != current[key][0]:
                values, start = current.pop(key)
                versions.append((key, *values, start, day))
        for key, values in rows.items():
            current.setdefault(key, (values, day))
    return versions + [(key, *values, start, None) for key, (values, start) in current.items()]


def history(spark, snapshots):
    rows = [(day, key, *values) for day, held in snapshots.items() for key, values in held.items()]
    taken = spark.createDataFrame([(day,) for day in snapshots], "day INT")
    return [tuple(r) for r in history_from_snapshots(spark.createDataFrame(rows, SCHEMA), taken, "day", ["id"], ["name", "city"]).collect()]


def test_keys_that_leave_and_return(spark):
    snapshots = {1: {1: ("a", None), None: (None, None)}, 3: {1: ("a", None)}, 4: {None: (None, None)}, 6: {},
                 7: {1: ("a", None), 2: ("b", "x")}, 9: {1: ("a", "y"), 2: ("b", "x")}}
    assert sorted(history(spark, snapshots), key=str) == sorted(
        [(1, "a", None, 1, 4), (None, None, None, 1, 3), (None, None, None, 4, 6), (1, "a", None, 7, 9), (1, "a", "y", 9, None),
         (2, "b", "x", 7, None)], key=str)


def test_random_snapshots(spark):
    rng = random.Random(1)
    snapshots = {day: {key: (rng.choice("ab"), rng.choice(["x", None])) for key in rng.sample(range(30), rng.randrange(0, 30))} for day in range(12)}
    assert sorted(history(spark, snapshots), key=str) == sorted(plain_history(snapshots), key=str)
