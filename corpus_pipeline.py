"""Preparation of a text corpus for training, from raw documents to packed sequences.

Each stage takes the session, a table of documents and the folder of the other
tables. All but the last return documents with the same columns; every stage's
result is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rainscape.llm import decontamination, language, packing
from rainscape.llm.exact_duplicates import exact_duplicates
from rainscape.llm.frames import written
from rainscape.llm.near_duplicates import near_duplicates


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the corpus labels; drop those without letters or that fit two languages equally."""
    return language.keep_identified(docs, language.learn(docs))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text. Rows that repeat both id and text stay once; rows without an id stay."""
    dropped = exact_duplicates(docs.where("doc_id is not null")).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near duplicates; rows without an id stay."""
    dropped = near_duplicates(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that consist mostly of them."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
