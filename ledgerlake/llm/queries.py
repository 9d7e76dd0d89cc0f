"""Jobs over a folder of Parquet tables, one per corpus operator.

Each takes (spark, folder) and runs over every row and the whole text of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (decontamination, exact_dedup, importance, language_id, line_dedup, personal_data, secret_scan,
                            sentencepiece_codec, simhash, substring_dedup, toxicity)
from ledgerlake.sources.tables import read_table


def _digest(text: Column | str) -> Column:
    return F.sha2(text, 256)


def _fold(folds: int) -> Column:
    """A document's fold for held-out tests: the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts that are equal after lower-casing, and the row that stays for each."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in windows of 20 words that occurred earlier."""
    kept = substring_dedup.remove_repeats(read_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", _digest("kept_text").alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of 3-word shingles, and the groups that differences of up to 2 bits link."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each text's piece ids and of what they decode to.

    The model is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentencepiece_codec.encode_and_decode(read_table(spark, folder, "documents"), model)
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                        _digest(F.array_join(F.col("piece_ids").cast("array<string>"), ",")).alias("ids_sha256"),
                        _digest("decoded_text").alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds at least 0.8 of a benchmark item's 5-word shingles, with the item."""
    return decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents outside fold 0 of 5, which stays unseen for tests."""
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0)
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and prediction for each document, and whether it was held out of training."""
    scores = toxicity.toxicity_scores(read_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each text: counts and a digest of the pattern matches, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return _span_columns(found, secret_scan.KINDS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each text: counts and a digest of the pattern matches, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return _span_columns(found, personal_data.KINDS)


def _span_columns(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind, the digest of the pattern matches and the list of all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*chosen: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*chosen))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, _digest(listed(of(*kinds))).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents resampled to resemble those labelled as good: weight, draw, and whether each is kept."""
    labels = read_table(spark, folder, "labels").where("quality = 1")
    return importance.resample(read_table(spark, folder, "documents"), labels.select("doc_id"), keep_share=0.85)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from documents outside fold 1 of 3.

    The pieces are those of piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, folder, "documents")
    model = language_id.train_languages(docs.where(_fold(3) != 1), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document an earlier document holds too, and a digest of what is left."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _digest("kept_text").alias("kept_sha256"))
