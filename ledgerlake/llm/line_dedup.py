"""Repeated lines across documents, found with levelled sorted runs of line hashes."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored, with_row_key
from ledgerlake.session import checkpoint_root

#: Two 64-bit hashes of a line, so that different lines practically never count as equal.
HASHES = ("hash", "hash2")
EDGES = " \t\n\x0b\x0c\r"


class LineRuns:
    """The lines of all documents seen so far, as sorted runs of hashes on levels.

    Every batch of documents adds one run to the lowest level. As soon as a level holds `fan_in`
    runs, they are merged into one run of the next level, so a batch meets few runs however many
    batches came before. Runs are bucketed and sorted by hash: a batch is sorted once and merged
    against each of them, and no run is shuffled again except when it is merged.
    """

    def __init__(self, spark: SparkSession, fan_in: int = 4, buckets: int | None = None):
        self.spark = spark
        self.fan_in = fan_in
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def _write(self, hashes: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (hashes.repartition(self.buckets, *HASHES).write.bucketBy(self.buckets, *HASHES).sortBy(*HASHES)
         .option("path", f"{checkpoint_root(self.spark)}/{name}").saveAsTable(name))
        return self.spark.table(name)

    def add(self, holders: DataFrame) -> DataFrame:
        """Add a batch of holders(hash, hash2, ...), one row per line, and return those not seen before."""
        for run in (run for level in self.levels for run in level):
            holders = holders.join(run.select(*HASHES).hint("merge"), list(HASHES), "left_anti")
        fresh = self._write(holders)
        level, run = 0, fresh
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan_in:
                return fresh
            merged = self.levels[level][0].select(*HASHES)
            for other in self.levels[level][1:]:
                merged = merged.unionByName(other.select(*HASHES))
            run, self.levels[level] = self._write(merged), []
            level += 1


def _line_key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z in lower case."""
    line = F.btrim(line, F.lit(EDGES))
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def _batch_of(docs: DataFrame, key: str, batches: int) -> Column:
    """The number of a row's batch; batches are consecutive in `key` and about equally large."""
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.agg(F.percentile_approx(key, shares, 1000)).first()[0] if shares else []
    return sum((F.when(F.col(key) > F.lit(cut), 1).otherwise(0) for cut in cuts or []), F.lit(0))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                        batches: int = 5, runs: LineRuns | None = None) -> DataFrame:
    """Every document without the lines that a document with a smaller id holds too.

    Texts are split at line feeds. Lines are equal if they agree apart from the case of A-Z and from
    white space at their ends. Lines of fewer than min_chars characters, so compared, always stay, and
    so do repeats within the first document that holds a line. Returns id_col, n_lines, n_dropped and
    kept_text; other columns of docs are ignored.

    A null or empty text is one empty line. Rows that repeat an id, or have none, are documents of
    their own, in the order of their ids (nulls first). An empty table gives no rows. With `runs` of an
    earlier call, all documents of that call count as earlier ones; theirs is then kept up to date.

    Documents pass in `batches` in the order of their ids. Each batch keeps one holder per line, drops
    the lines that earlier runs hold, and adds its own run. A line that a third of all documents share
    is one row per task before it is shuffled, and one row per document after that.
    """
    docs, key = with_row_key(docs, id_col)
    spark, row, text = docs.sparkSession, "row", F.coalesce(F.col(text_col), F.lit(""))
    runs = runs or LineRuns(spark)
    lines = (docs.select(_batch_of(docs, key, batches).alias("batch"), F.col(key).alias(row),
                         F.posexplode(F.split(text, "\n")).alias("place", "line"))
             .select("batch", row, "place", _line_key(F.col("line")).alias("line")).where(F.length("line") >= min_chars)
             .select("batch", row, "place", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("hash2")))
    lines = stored(lines, "line-hashes")

    repeats = None
    for batch in range(batches):
        own = lines.where(F.col("batch") == batch)
        first = runs.add(own.groupBy(*HASHES).agg(F.min(row).alias(row)))
        later = own.join(first, [*HASHES, row], "left_anti").select(row, "place")
        repeats = later if repeats is None else repeats.unionByName(later)
    gone = repeats.groupBy(row).agg(F.collect_list("place").alias("gone"))

    joined = docs.select(F.col(key).alias(row), F.col(id_col).alias("id"), text.alias("text")) \
        .join(gone, row, "left").withColumn("lines", F.split("text", "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.array_join(F.transform(left, lambda place: F.get("lines", place)), "\n")
    return joined.select(F.col("id").alias(id_col), F.size("lines").cast("long").alias("n_lines"),
                         F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
                         F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("kept_text"))
