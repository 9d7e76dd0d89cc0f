"""Row keys and written intermediate tables shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df to the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a read of these files, not a recomputation.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of df has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """docs with a column that is unique, never null and ordered as id_col, and its name.

    Usually that is id_col itself. If ids repeat or are missing, the rows are numbered in the
    order of id_col (nulls first) and stored, so that the numbers stay as they are.
    """
    key = F.col(id_col)
    repeats = docs.groupBy(key.alias("k")).agg(F.count("*").alias("n")).where("n > 1 or k is null")
    if repeats.isEmpty():
        return docs, id_col
    name = free_name(docs, "row_key")
    order = [key.asc_nulls_first(), *(F.col(f"`{c}`") for c, t in docs.dtypes if c != id_col and t == "string")]
    numbered = (docs.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn(name, F.monotonically_increasing_id()))
    return stored(numbered, "numbered-rows"), name


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, size: int) -> DataFrame:
    """About `size` documents of each value of label_col, with that column added.

    Rows of labels(id_col, label_col) are chosen by a hash of the id, at most 2 * size for each
    value on average, so they are few enough to broadcast. The values are collected, so label_col
    must have few of them. Null labels and ids are left out.
    """
    usable = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label_col)
    counts = usable.groupBy(label_col).count().collect()
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for value, count in counts:
        chosen |= (F.col(label_col) == F.lit(value)) & (draw < size / count)
    few = usable.where(chosen).limit(2 * size * max(1, len(counts)))
    return docs.join(F.broadcast(few), id_col)
