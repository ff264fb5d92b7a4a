"""Prepare a document corpus for training: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir) and returns the documents that the next one works on,
with the columns of ``documents``; the last returns the packed sequences. ``run`` applies all
stages to the documents of a folder and writes each result to the shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeworks.llm import line_dedup, mixing, packing, simhash, toxicity
from cubeworks.llm.scratch import keep


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, does not reject."""
    scored = toxicity.score_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = scored.where("predicted = 1").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that nearly repeat an earlier one; ``n_chars`` follows the text.

    A document that consisted of such lines only goes. One that was empty before stays.
    """
    was_empty = F.length(F.trim(F.coalesce("text", F.lit("")))) == 0
    cleaned = line_dedup.remove_repeated_lines(docs.withColumn("_was_empty", was_empty))
    cleaned = cleaned.where(F.col("_was_empty") | (F.length(F.trim("text")) > 0))
    return (cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.keep_one_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it, none to twice."""
    # Written first, so that a row keeps its number however often it is read.
    rows = keep(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    copies = mixing.mix(rows, row="_row").select("_row", F.col("copies").alias("_copies"))
    return (rows.join(copies, "_row")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 4,096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    return packing.pack(packing.token_pieces(docs, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages in turn to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
