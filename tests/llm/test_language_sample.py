"""The training sample of the language model, on texts made up for the test."""

from rivulet.llm.language_id import count_contexts


def test_languages_with_few_long_texts_are_learned(spark):
    rows = [(f"l{n}", f"text {n} " * 1000) for n in range(20)]
    counts = count_contexts(spark.createDataFrame(rows, "lang STRING, text STRING"), max_bytes=10)
    assert {r["lang"] for r in counts.select("lang").distinct().collect()} == {lang for lang, _ in rows}
