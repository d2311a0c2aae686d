"""The corpus operators applied to whole tables: each function takes the session
and the folder that holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainscape.llm import decontamination, disclosure, language, packing, quality, repeats, token_files, url_rules
from rainscape.llm.exact_duplicates import exact_duplicates
from rainscape.llm.frames import in_every_third
from rainscape.llm.near_duplicates import near_duplicates
from rainscape.llm.repeated_lines import drop_repeated_lines

#: Rules for page URLs: host, path and verdict.
URL_RULES_SQL = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, which one of each group stays, and each text's SHA-256."""
    docs = _table(spark, folder, "documents")
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled rows that aren't held out."""
    docs = _table(spark, folder, "documents")
    weights = quality.learn(docs, _table(spark, folder, "labels").where(~in_every_third()))
    return quality.score(docs, weights).select(
        "doc_id",
        in_every_third().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the ``lang`` of the rows that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = language.learn(docs.where(~in_every_third()))
    return language.identify(docs, model).select(
        "doc_id", in_every_third().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return url_rules.judge(_table(spark, folder, "pages"), spark.sql(URL_RULES_SQL))


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), 2048)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to binary token files and read back where each one stands, with a checksum."""
    docs = _table(spark, folder, "documents")
    files = token_files.write_tokens(docs, token_files.token_folder(docs), _tokenizer("byte_bpe_50k.json"))
    return token_files.read_tokens(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), 20).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document stand in an earlier one too, and a digest of the text without them."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their runs of five words, and each one's links."""
    return near_duplicates(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the terms near it that disclose it."""
    kinds = F.array(*map(F.lit, disclosure.KINDS))

    def listed(spans):
        one = lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])
        return F.array_join(F.transform(spans, one), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == disclosure.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] < 4)
    return disclosure.disclosures(_table(spark, folder, "documents")).select(
        "doc_id", *map(count, disclosure.KINDS[:4]), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
