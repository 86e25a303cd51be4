"""The corpus jobs: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm import lines, mixing, packing, quality, repeats, simhash, spans, toxicity, urls
from logsieve.llm.tables import read_table


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_pieces(docs: DataFrame, capacity: int = 4096) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its token ids."""
    pieces = packing.tokenized_pieces(docs, tokenizer_definition(), capacity)
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(summed, capacity)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packed_pieces(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, with its fingerprint in hexadecimal."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Model:
    labels = read_table(spark, tables_dir, "labels")
    return toxicity.fit(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that did not see the labels of the held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), toxicity_model(spark, docs, tables_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without runs of lines that an earlier document has."""
    return lines.drop_repeated_runs(read_table(spark, tables_dir, "documents"))


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without passages that an earlier document has, and which documents those are."""
    return spans.drop_repeated_spans(read_table(spark, tables_dir, "documents"))


def cut_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in strings that occur elsewhere, and a checksum of what is left."""
    cut = repeats.cut_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")


# Verdict, host and path of the rules for crawled pages.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return urls.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
