"""A training corpus from raw documents: toxic texts, copies and benchmark leaks go, then pieces are made.

STAGES lists the steps in order. Each takes (spark, docs, folder), where folder holds the tables
`labels` and `benchmark`, and returns the documents it keeps, with all their columns. The last
step returns the encoded corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, exact_dedup, queries, sentencepiece_codec, simhash, toxicity
from ledgerlake.llm.tables import stored, with_row_key
from ledgerlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model scores below 0.5."""
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    keyed, key = with_row_key(docs, "doc_id")
    kept = exact_dedup.exact_duplicates(keyed, key).where("kept").select(key)
    return keyed.join(kept, key, "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest id."""
    keyed, key = with_row_key(docs, "doc_id")
    kept = simhash.near_duplicates(keyed, 3, 2, key).where(F.col(key) == F.col("component_id")).select(key)
    return keyed.join(kept, key, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every remaining document as SentencePiece ids, with the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encode_and_decode(docs, model)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each one returns."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
