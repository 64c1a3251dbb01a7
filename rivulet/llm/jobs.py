"""The operators applied to whole tables; each job takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (decontamination, embedding_dedup, filter_audit, importance_sampling, language_id, line_dedup,
                         mixture_packing, quality_voting, recurrent_lm, simhash_dedup, unit_dedup, url_filter)

#: Which hosts and paths of the crawl to take.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(folds: int, id_col: str = "doc_id") -> Column:
    """A fixed assignment of documents to folds, by the CRC-32 of the id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a known one."""
    documents = table(spark, tables_dir, "documents")
    model = language_id.fit_languages(documents.where(fold(5) != 0))
    return language_id.identify_languages(documents, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def quality_model(documents: DataFrame, labels: DataFrame) -> quality_voting.Neighbours:
    return quality_voting.fit_neighbours(documents, labels.where(fold(3) != 1))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    documents = table(spark, tables_dir, "documents")
    model = quality_model(documents, table(spark, tables_dir, "labels"))
    score = quality_voting.quality_score(spark, model)
    return documents.select("doc_id", score(F.col("text").cast("string")).alias("score")).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its token ids."""
    pieces = pack(table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")


def pack(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Windows of 1,024 tokens over the 50k byte-level vocabulary; documents end with id 0."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return mixture_packing.pack_mixture(documents, rank_file, special={"<|endoftext|>": 50256})


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    groups = simhash_dedup.simhash_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL lists allow or block every page, and by which rule."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def near_copies_of_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near copies every embedding has, and which one of them stays."""
    return embedding_dedup.near_vectors(table(spark, tables_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts without the lines that stand earlier in the corpus, and where those were."""
    return _kept(unit_dedup.without_repeated_units(table(spark, tables_dir, "documents")))


def documents_without_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts without the lines of which a near copy stands earlier in the corpus, and where those were."""
    return _kept(line_dedup.without_near_copies(table(spark, tables_dir, "documents")))


def _kept(documents: DataFrame) -> DataFrame:
    return documents.select("document.doc_id", F.col("kept_text").alias("text"), F.size("removed").alias("n_removed"), "removed")


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    drawn = importance_sampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), longest=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in all orders of application."""
    documents, failures = filter_audit.text_failures(table(spark, tables_dir, "documents"))
    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    counts = filter_audit.mask_counts(documents, table(spark, tables_dir, "labels"), failures, part)
    return filter_audit.audit_filters(counts, "ABCDE")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a language model learned from six sevenths of them."""
    documents = table(spark, tables_dir, "documents")
    scored = recurrent_lm.likelihoods(documents, learn=fold(7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
