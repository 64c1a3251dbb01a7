"""How quality filters overlap: what each would remove in every order of application.

Every document has a mask of the filters that it fails, and documents are counted
by part and mask. A cell of that count is folded across all orders of the filters:
the first failing filter of an order removes the cell, later ones would have
removed it too. The cells of a part are then added up element by element. So the
texts are read once, whatever the number of orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.staging import written

MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(documents: DataFrame, text_col: str = "text") -> tuple[DataFrame, dict[str, Column]]:
    """The documents with the columns that the conditions need, and when a text fails.

    A: under 50 words; B: under 65% of the words are distinct; C: over 5% of the
    characters are capitals A-Z; D: a sign of markup or code occurs.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    measured = documents.withColumns({"_text": text, "_words": words}).withColumns(
        {"_n": F.size("_words").cast("bigint"), "_distinct": F.size(F.array_distinct("_words"))})
    return measured, {
        "A": F.col("_n") < 50,
        "B": 100 * F.col("_distinct") < 65 * F.col("_n"),
        "C": 100 * F.regexp_count("_text", F.lit("[A-Z]")) > 5 * F.length("_text"),
        "D": F.col("_text").rlike(r"[#$%&*|]"),
    }


def mask_counts(documents: DataFrame, labels: DataFrame, failures: Mapping[str, Column], part: Column,
                id_col: str = "doc_id") -> DataFrame:
    """(part, mask, n, good, toxic): documents, and those labelled so, by the filters that they fail.

    The lowest bits of ``mask`` stand for ``failures`` in order, the next one for
    repeats: texts (column ``_text``) that a smaller id has too. All documents are
    counted as repeats first; then one of each text is moved. So no group of equal
    texts comes together in one task.
    """
    mask = reduce(Column.bitwiseOR, (F.when(c, F.lit(1 << n)).otherwise(F.lit(0)) for n, c in enumerate(failures.values())))
    facts = documents.select(F.col(id_col).alias("id"), part.alias("part"), mask.alias("mask"), F.sha2("_text", 256).alias("digest"))
    known = labels.groupBy(F.col(id_col).alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    facts = written(facts.join(known, F.col("id") == F.col("labelled"), "left").select(
        "id", "part", "mask", "digest", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))), "facts")

    kind = ["part", "mask", "good", "toxic"]
    first = facts.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", *kind)).alias("first"))
    firsts = first.select("first.*").groupBy(*kind).count()
    repeats = F.col("mask").bitwiseOR(F.lit(1 << len(failures)))
    cells = (facts.groupBy(*kind).count().withColumn("mask", repeats)
             .union(firsts).union(firsts.withColumns({"mask": repeats, "count": -F.col("count")})))
    return cells.groupBy("part", "mask").agg(
        F.sum("count").alias("n"), F.sum(F.col("count") * F.col("good")).alias("good"), F.sum(F.col("count") * F.col("toxic")).alias("toxic"))


def _folded(cell: Column, orders: Column) -> Column:
    """The measures of a cell at every step of every order, one list."""
    def step(state: Column, bit: Column) -> Column:
        fails, gone = cell["mask"].bitwiseAND(bit) != 0, cell["mask"].bitwiseAND(state["before"]) != 0
        zero = F.lit(0).cast("bigint")
        def counted(when: Column, what: str = "n") -> Column:
            return F.when(when, cell[what]).otherwise(zero)
        measures = (counted(~fails & ~gone), counted(fails & ~gone), counted(fails & gone), counted(cell["mask"] == bit),
                    counted(fails & ~gone, "good"), counted(fails & ~gone, "toxic"))
        now = F.struct(*(m.alias(name) for m, name in zip(measures, MEASURES)))
        return F.struct(state["before"].bitwiseOR(bit).alias("before"), F.concat(state["steps"], F.array(now)).alias("steps"))

    start = F.struct(F.lit(0).alias("before"), F.array().cast(f"array<struct<{','.join(f'{m}:bigint' for m in MEASURES)}>>").alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def audit_filters(counts: DataFrame, filters: str) -> DataFrame:
    """What every filter does at every step of every order, by part.

    ``counts`` comes from ``mask_counts``, ``filters`` has one letter a bit. Rows:
    part, filter_order, step (from 1), the measures in documents, and ``shapley``,
    what the step's filter removes in all orders together. A part without any
    failure has zeros; an empty table gives no rows.
    """
    names = ["".join(order) for order in permutations(filters)]
    orders = F.array(*(F.array(*(F.lit(1 << filters.index(f)) for f in name)) for name in names))
    # A part has at most one cell for each set of filters.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))

    def added(a: Column, b: Column) -> Column:
        return F.struct(*((a[m] + b[m]).alias(m) for m in MEASURES))

    folded = parts.select("part", F.transform("cells", lambda cell: _folded(cell, orders)).alias("cells"))
    total = F.aggregate(F.slice("cells", 2, 1 << len(filters)), F.get("cells", F.lit(0)), lambda a, b: F.zip_with(a, b, added))
    steps = folded.select("part", F.posexplode(total).alias("at", "m"))
    order = F.get(F.array(*map(F.lit, names)), F.floor(F.col("at") / len(filters)).cast("int"))
    named = steps.select("part", order.alias("filter_order"), (F.col("at") % len(filters) + 1).alias("step"), "m.*")
    letter = F.substr("filter_order", F.col("step"), F.lit(1))
    return named.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
