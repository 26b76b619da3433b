"""Turn a table of raw documents into clean, tokenised training text.

Each stage reads what the one before it wrote as Parquet. All but the last
return rows with the columns of the documents they were given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import byte_pair, quality_rules, secret_scan, simhash, winnowing
from loanlens.llm.text import read_documents
from loanlens.session import checkpoint_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rules or the rules learned from the labels reject."""
    return quality_rules.keep_good(docs, read_documents(spark, sf_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id."""
    return simhash.keep_first(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return winnowing.drop_overlapping(docs, read_documents(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mask, and count the characters anew."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text, their number, and whether they decode to the text again."""
    encoded = byte_pair.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_pair.RANK_FILE))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumns({"n_tokens": F.size("token_ids"), "round_trip": same}).drop("decoded")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", mask_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; tables in between lie below ``spark.checkpoint.dir``."""
    docs, folder = read_documents(spark, sf_dir), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
