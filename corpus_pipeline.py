"""From raw documents to training ids: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, folder) and returns a table; ``run`` writes it as Parquet
and reads it again as the documents of the next stage.

Ids of documents may be null or repeated. The stages tell rows apart by a number of their
own, which rises with the id, so no row is lost or multiplied by a join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovalrank.llm.decontamination import find_benchmark_texts
from ovalrank.llm.jaccard_join import link_similar_texts
from ovalrank.llm.quality_grades import keep_good_documents
from ovalrank.llm.sentence_pieces import encode_and_decode
from ovalrank.llm.substring_dedup import cut_repeated_passages
from ovalrank.llm.tables import read_table, stored


#: Column with the number of a row, from the first stage up to the encoding.
ROW = "stage_row"


def numbered(docs: DataFrame, read_once: bool = False) -> DataFrame:
    """``docs`` with a distinct number per row, in order of id and null ids last. Numbers that are there stay.

    Another run could number equal rows differently, so the table is stored unless it is ``read_once``.
    """
    if ROW in docs.columns:
        return docs
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).withColumn(ROW, F.monotonically_increasing_id())
    return ordered if read_once else stored(ordered, "numbered")


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than toxic or of poor quality."""
    return keep_good_documents(spark, numbered(docs, read_once=True), folder, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Texts without words are linked with nothing; of these only repeated rows go.
    """
    docs = numbered(docs)
    first = docs.groupBy("doc_id", F.xxhash64("text")).agg(F.min(ROW).alias(ROW))
    kept = link_similar_texts(docs, ROW).where(F.col("component_id") == F.col(ROW)).join(first, ROW, "left_semi")
    return docs.join(kept, ROW, "left_semi").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of earlier ones; those left without a word go."""
    docs = numbered(docs)
    left = cut_repeated_passages(docs, ROW).where("n_removed = 0 or n_removed < n_words")
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    return left.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark text occurs."""
    docs = numbered(docs)
    found = find_benchmark_texts(docs, read_table(spark, folder, "benchmark"), ROW).where(F.size("hits") > 0)
    return docs.join(found, ROW, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Ids of each document, with their number and digests of ids and decoded text."""
    return encode_and_decode(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark texts", benchmark_texts),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
