"""Parquet layer tables under one warehouse root.

A table is replaced whole, beside the version that readers see, and becomes current in one step. So a
stop during a write leaves the old table readable, and a job may read the table that it replaces.
Reading a written table back cuts the lineage, so a lost executor recomputes from the stored table
rather than from the raw files.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.operators.conform import REJECT_COLUMNS


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


class TableList:
    """Which version of each table is current, as numbered files of which the last complete one counts.

    Every change writes the whole list as the next number, so several tables can change in one step. Of two
    writers that change it at the same moment, the second fails and can try again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self._last = spark, path, 0

    def _file(self, number: int):
        return _hadoop_path(self.spark, f"{self.path}/{number}.json")

    def _in_use(self, number: int) -> bool:
        file, fs = self._file(number)
        return bool(fs.exists(file))

    def _latest_number(self) -> int:
        """The highest number in use; there are no gaps, so steps of doubled, then halved width find it."""
        step = 1
        while self._in_use(self._last + step):
            self._last, step = self._last + step, 2 * step
        while step > 1:
            step //= 2
            if self._in_use(self._last + step):
                self._last += step
        return self._last

    def load(self) -> dict:
        for number in range(self._latest_number(), 0, -1):
            file, fs = self._file(number)
            stream = fs.open(file)
            try:
                return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            except ValueError:  # its writer stopped half-way, so the list before it still holds
                continue
            finally:
                stream.close()
        return {"release": None, "tables": {}}

    def save(self, listed: dict) -> None:
        file, fs = self._file(self._latest_number() + 1)
        stream = fs.create(file, False)
        stream.write(json.dumps(listed).encode())
        stream.close()


class Warehouse:
    """Layer tables (bronze, silver, gold) under `root`.

    Each table has two places, `<layer>/<name>/0.parquet` and `1.parquet`. One holds the current version; the
    next is written to the other, where it replaces the one before. So a table takes at most twice its size, and
    a read that has begun stays valid until the table is replaced twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._list = TableList(spark, f"{self.root}/_tables")
        self._made: set[str] = set()

    def path(self, layer: str, name: str) -> str:
        """Where data that is not replaced whole, such as the reject log, lies."""
        return f"{self.root}/{layer}/{name}.parquet"

    def _place(self, layer: str, name: str, place: int) -> str:
        return f"{self.root}/{layer}/{name}/{place}.parquet"

    def _free(self, layer: str, name: str) -> int:
        return 1 - self._list.load()["tables"].get(f"{layer}/{name}", 1)

    def exists(self, layer: str, name: str) -> bool:
        return f"{layer}/{name}" in self._list.load()["tables"]

    def write(self, df: DataFrame, layer: str, name: str, skip_empty: bool = False,
              partition_by: tuple[str, ...] = ()) -> bool:
        """Replace a table. With `skip_empty`, an empty input leaves the old table in place.

        Returns whether it wrote.
        """
        if skip_empty and df.isEmpty():
            return False
        self.stage(df, layer, name, partition_by)
        self.publish(layer, [name])
        return True

    def stage(self, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> None:
        """Write a table's next version, which readers don't see before it is published."""
        path = self._place(layer, name, self._free(layer, name))
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        self._made.add(path)

    def staged(self, layer: str, name: str) -> DataFrame:
        """The version that `stage` wrote last, until it is published."""
        return self.spark.read.parquet(self._place(layer, name, self._free(layer, name)))

    def publish(self, layer: str, names: Sequence[str], release: str | None = None) -> None:
        """Make the staged versions of these tables current, all in one step, and remember the release's name."""
        listed = self._list.load()
        for key in (f"{layer}/{name}" for name in names):
            listed["tables"][key] = 1 - listed["tables"].get(key, 1)
        self._list.save({"release": release or listed["release"], "tables": listed["tables"]})

    def release(self) -> str | None:
        """The last named release."""
        return self._list.load()["release"]

    def read(self, layer: str, name: str) -> DataFrame:
        listed = self._list.load()["tables"]
        if f"{layer}/{name}" not in listed:
            raise FileNotFoundError(f"{self.root} has no table {layer}/{name}")
        return self.spark.read.parquet(self._place(layer, name, listed[f"{layer}/{name}"]))

    def drop(self, layer: str, name: str) -> None:
        """Delete a table this warehouse object wrote; tables it did not write are left alone."""
        listed = self._list.load()
        path = self._place(layer, name, listed["tables"].pop(f"{layer}/{name}", 0))
        if path not in self._made:
            raise PermissionError(f"{path} was not written by this run; not deleting it")
        self._list.save(listed)
        p, fs = _hadoop_path(self.spark, path)
        fs.delete(p, True)
        self._made.discard(path)


class RejectLog:
    """The shared reject log, partitioned by batch_id and source_dataset.

    A batch replaces only its own partitions, so a repeated batch id is idempotent and a new
    one appends; an empty batch still clears its partitions.
    """

    PARTITIONS = ("batch_id", "source_dataset")
    SEEDED = "_seeded"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _batch_path(self, batch_id: str) -> str:
        # Escaped as Spark escapes partition values.
        name = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", batch_id)
        return f"{self.path}/batch_id={name}"

    def seed(self, history: DataFrame) -> None:
        """Start the log from an existing history table (all of its batches)."""
        history.select(*REJECT_COLUMNS, "batch_id").write.mode("overwrite") \
            .partitionBy(*self.PARTITIONS).parquet(self.path)
        marker, fs = _hadoop_path(self.spark, f"{self.path}/{self.SEEDED}")
        fs.create(marker).close()

    def is_seeded(self) -> bool:
        """A seed ran to its end. Spark's own marker counts too, but not every cluster writes it."""
        return any(path_exists(self.spark, f"{self.path}/{name}") for name in (self.SEEDED, "_SUCCESS"))

    def write_batch(self, rejects: DataFrame, batch_id: str) -> None:
        """Replace every row of `batch_id` with `rejects` (which may be empty)."""
        rejects.select(*REJECT_COLUMNS).write.mode("overwrite") \
            .partitionBy("source_dataset").parquet(self._batch_path(batch_id))

    def write_source(self, rejects: DataFrame, batch_id: str, source: str) -> None:
        """Replace the rows of one source within `batch_id`."""
        rejects.select(*[c for c in REJECT_COLUMNS if c != "source_dataset"]) \
            .write.mode("overwrite") \
            .parquet(f"{self._batch_path(batch_id)}/source_dataset={source}")

    def read(self) -> DataFrame:
        """The whole log; batch ids stay text even where all of them look like numbers."""
        log = self.spark.read.option("basePath", self.path)
        fields = [T.StructField(f.name, T.StringType()) if f.name in self.PARTITIONS else f
                  for f in log.parquet(self.path).schema]
        return log.schema(T.StructType(fields)).parquet(self.path).select(*REJECT_COLUMNS, "batch_id")
