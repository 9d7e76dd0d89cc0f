"""Exact duplicates through counting quotient filters, verified on the texts themselves."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import with_row_key

#: Fingerprints that one merge holds, about 20 bytes each.
SLICE_ROWS = 1 << 19


def _folded(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(texts, ""))


def _fingerprints(texts: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t.as_buffer()) for t in texts.cast(pa.large_binary())),
                       np.uint64, len(texts))


def _filter_parts(slice_bits: int):
    """Build one counting quotient filter per partition, cut into slices by the top bits.

    The quotient is a fingerprint's upper half and the remainder its lower half. Entries are
    sorted by quotient, then remainder, and carry a count, so equal slices of two filters merge
    without loss.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            found = _fingerprints(_folded(batch.column(0)))
            held, counts = _merge([held, found], [counts, np.ones(len(found), np.int64)])
        where = (held >> np.uint64(64 - slice_bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(where, prepend=-1))
        rows = [(int(where[a]), (held[a:b] >> np.uint64(32)).astype("<u4").tobytes(),
                 (held[a:b] & np.uint64(0xFFFFFFFF)).astype("<u4").tobytes(), counts[a:b].astype("<i8").tobytes())
                for a, b in zip(cuts, [*cuts[1:], len(held)])]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                ["slice", "quotients", "remainders", "counts"])
    return build


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    merged, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(merged), np.int64)
    np.add.at(total, place, np.concatenate(counts))
    return merged, total


def _merge_slice(parts: pd.DataFrame) -> pd.DataFrame:
    keys = [np.frombuffer(q, "<u4").astype(np.uint64) << np.uint64(32) | np.frombuffer(r, "<u4").astype(np.uint64)
            for q, r in zip(parts["quotients"], parts["remainders"])]
    merged, total = _merge(keys, [np.frombuffer(c, "<i8") for c in parts["counts"]])
    return pd.DataFrame({"fingerprint": merged[total > 1].view(np.int64)})


def repeated_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints that more than one row of a one-column table of texts has."""
    slice_bits = max(6, math.ceil(math.log2(max(1, texts.count()) / SLICE_ROWS)))
    filters = texts.mapInArrow(_filter_parts(slice_bits),
                               "slice int, quotients binary, remainders binary, counts binary")
    return filters.groupBy("slice").applyInPandas(_merge_slice, "fingerprint long")


def _with_fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folded = _folded(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), folded, pa.array(_fingerprints(folded).view(np.int64))],
                                         ["key", "text", "fingerprint"])


def _with_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(t.as_buffer()).hexdigest()
                   for t in _folded(batch.column(2)).cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(digests, pa.string())],
                                         ["key", "id", "text_sha256"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the row that stays for its text.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of
    equal texts the largest id stays. Returns id_col, keep_id, group_size, kept and
    text_sha256, the digest of the lower-cased text. Other columns of docs are ignored.

    Rows that repeat an id, or have none, are documents of their own: exactly one row of each
    group is kept, and a null id counts as the smallest. An empty table gives no rows.

    Each partition counts its fingerprints in a quotient filter, and the filters merge slice by
    slice, so a text that fills a third of the table is one entry per partition. Only texts
    whose fingerprint repeats are compared, grouped by their bytes.
    """
    docs, key = with_row_key(docs, id_col)
    ids = dict(docs.dtypes)[id_col]
    text = F.col(text_col).alias("text")
    repeated = repeated_fingerprints(docs.select(text))
    candidates = (docs.select(F.col(key).cast("long").alias("key"), text)
                  .mapInArrow(_with_fingerprint, "key long, text string, fingerprint long")
                  .join(repeated, "fingerprint", "left_semi"))
    groups = (candidates.groupBy("text").agg(F.max("key").alias("keep_key"), F.count("*").alias("size"))
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_key", "size"))
    if key != id_col:
        kept_ids = docs.select(F.col(key).alias("keep_key"), F.col(id_col).alias("keep_id"))
        groups = groups.join(kept_ids, "keep_key")
    else:
        groups = groups.withColumn("keep_id", F.col("keep_key").cast(ids))
    alone = F.col("size").isNull()
    return (docs.select(F.col(key).cast("long").alias("key"), F.col(id_col).alias("id"), text)
            .mapInArrow(_with_digest, f"key long, id {ids}, text_sha256 string")
            .join(groups, "text_sha256", "left")
            .select(F.col("id").alias(id_col),
                    F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("keep_key") == F.col("key"))).alias("kept"),
                    "text_sha256"))
