"""Lines or paragraphs of documents: finding, normalising and removing them.

A unit is what lies between two separators (a line feed for lines, two for
paragraphs). It is compared by its words: A-Z lower-cased, other ASCII
characters than letters and digits taken as space. Units without a word are
never compared or removed.

``row_key`` is a hash of a document's id and text. It tells documents apart even
where ids repeat; rows with equal id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.staging import written

_WORDS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c == 0x0A
               else 0x20 for c in range(256))


def keyed(documents: DataFrame, id_col: str) -> DataFrame:
    """id, text and ``row_key`` of every document."""
    return documents.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"),
                            F.xxhash64(F.col(id_col), F.col("text").cast("string")).alias("row_key"))


def normal_words(text: str) -> list[bytes]:
    return text.encode().translate(_WORDS).split()


def unit_words(text: str, separator: str) -> Iterator[tuple[int, int, int, list[bytes]]]:
    """Number, start, length (in characters) and normalised words of every unit that has a word."""
    start = 0
    normal = text.encode().translate(_WORDS).split(separator.encode())
    for n, (unit, plain) in enumerate(zip(text.split(separator), normal, strict=True)):
        if words := plain.split():
            yield n, start, len(unit), words
        start += len(unit) + len(separator)


def without_units(documents: DataFrame, removed: DataFrame, separator: str, id_col: str) -> DataFrame:
    """Every document with ``kept_text`` and ``removed`` (unit, start and length in the original text).

    ``removed`` has the columns row_key, unit, start and length. All columns of
    ``documents`` are kept; they come as one struct, ``document``, so that no
    names can clash.
    """
    # A list holds units of one document, so it is no longer than the document.
    lists = written(removed.groupBy(F.col("row_key").alias("of")).agg(
        F.sort_array(F.collect_set(F.struct("unit", "start", "length"))).alias("removed")), "removed")
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64(
        F.col(id_col), F.col("text").cast("string")).alias("row_key"))
    whole = F.col("document")["text"].cast("string")
    # A hash join: sorting would move every text once more.
    joined = rows.join(lists.hint("shuffle_hash"), F.col("row_key") == F.col("of"), "left").select(
        "document", "removed", F.when(F.col("removed").isNotNull(), F.split(whole, separator, -1)).alias("parts"))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("removed")["unit"])
    kept = F.array_join(F.transform(numbers, lambda n: F.get("parts", n)), separator)
    return joined.select(
        "document", F.when(F.col("removed").isNull(), whole).otherwise(kept).alias("kept_text"),
        F.coalesce("removed", F.array().cast(lists.schema["removed"].dataType)).alias("removed"))
