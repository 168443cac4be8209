"""A keyed, partitioned Parquet table written in atomic, idempotent batches.

Layout: ``<root>/<partition>=<value>/batch=<id>/part-*.parquet``, or without the first
folder if the table has no partition column.

* A batch is written into a private staging folder under ``<root>/_staging``, its folders
  are renamed into place, and a marker in ``<root>/_committed`` makes it visible, so readers
  see all of it or none of it.  Writing a batch id that is already committed does nothing:
  a replayed micro-batch (same id, same data) leaves the table unchanged.
* Keys are resolved on read.  Each table names the ordering that picks the
  surviving version of a key (earliest launch, smallest log position, latest
  alert, latest write), so the result does not depend on batch order and a
  re-delivered row is harmless.  Resolution is a partial aggregate per key.
* A report on some partitions names them, and only their folders are listed and read,
  however many batches the table has.
* Compaction writes the resolved rows of closed partitions, plus the open ones
  unchanged, into a new table folder; the old folder is left as it is for the
  caller to retire once readers have moved.

This assumes one writer per table, as a streaming query with its own checkpoint
provides; it is not a general transactional store.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value


class Folders:
    """Directory operations through the Hadoop file system of a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._Path(src), self._Path(dst)))

    def delete_own(self, path: str) -> None:
        """Delete a staging folder this process created."""
        self._fs.delete(self._Path(path), True)

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))]


@dataclass
class KeyedTable:
    """A table of ``schema`` rows keyed by ``key``; ``order`` picks the surviving
    version of a key (``keep`` = "min" or "max" of the ordering struct)."""

    spark: SparkSession
    root: str
    schema: StructType
    key: list[str]
    order: list[str]
    keep: str = "min"
    partition: str | None = None
    columns: list[str] = field(default_factory=list)

    def __post_init__(self):
        if self.keep not in ("min", "max"):
            raise ValueError("keep must be 'min' or 'max'")
        self._fs = Folders(self.spark, self.root)
        self._fs.mkdirs(self.root)

    # --- writing ---------------------------------------------------------------

    def _marker(self, batch_id: int) -> str:
        return os.path.join(self.root, "_committed", str(int(batch_id)))

    def committed(self, batch_id: int) -> bool:
        return self._fs.exists(self._marker(batch_id))

    def batch_ids(self) -> list[int]:
        return sorted(int(name) for name in self._fs.children(os.path.join(self.root, "_committed")))

    def next_batch_id(self) -> int:
        ids = self.batch_ids()
        return ids[-1] + 1 if ids else 0

    def write_batch(self, rows: DataFrame, batch_id: int) -> bool:
        """Commit ``rows`` as batch ``batch_id``; False when it was already committed."""
        if self.committed(batch_id):
            return False
        staging = os.path.join(self.root, "_staging", f"{int(batch_id)}-{uuid.uuid4().hex}")
        writer = rows.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists")
        if self.partition:
            writer = writer.partitionBy(self.partition)
        writer.parquet(staging)
        own = f"{BATCH_COLUMN}={int(batch_id)}"
        parts = [n for n in self._fs.children(staging) if n.startswith(f"{self.partition}=")] if self.partition else [""]
        for part in parts:
            target = os.path.join(self.root, part, own)
            # A folder that is there already comes from a try that stopped half-way, with the same rows.
            if not self._fs.exists(target):
                self._fs.mkdirs(os.path.join(self.root, part))
                if not self._fs.rename(os.path.join(staging, part), target) and not self._fs.exists(target):
                    raise OSError(f"could not commit batch {batch_id} of {self.root}")
        self._fs.mkdirs(self._marker(batch_id))
        if self._fs.exists(staging):
            self._fs.delete_own(staging)
        return True

    def append(self, rows: DataFrame) -> int:
        """Commit ``rows`` as the next batch (single writer); returns its id."""
        batch_id = self.next_batch_id()
        self.write_batch(rows, batch_id)
        return batch_id

    # --- reading ---------------------------------------------------------------

    def _read_schema(self) -> StructType:
        return StructType(list(self.schema.fields) + [StructField(BATCH_COLUMN, LongType())])

    def versions(self, only: list | None = None) -> DataFrame:
        """Every stored row with its batch id, before key resolution.  With ``only``, a list of partition
        values, no other folders are listed or read; None stands for the null partition."""
        ids = self.batch_ids()
        paths = [self.root] if only is None else [path for path in (
            os.path.join(self.root, f"{self.partition}={NULL_FOLDER if v is None else v}") for v in only) if self._fs.exists(path)]
        if not ids or not paths:
            return self.spark.createDataFrame([], self._read_schema())
        rows = self.spark.read.schema(self._read_schema()).option("basePath", self.root).parquet(*paths)
        return rows.where(F.col(BATCH_COLUMN) <= ids[-1])

    def resolved(self, where=None, only: list | None = None) -> DataFrame:
        """One row per key with every stored column.  ``where`` (a Column) is applied, and ``only`` chooses
        partitions, before resolution."""
        rows = self.versions(only)
        return self.one_per_key(rows if where is None else rows.where(where))

    def one_per_key(self, rows: DataFrame) -> DataFrame:
        """The version of each key in ``rows`` that the table would keep."""
        values = [c for c in rows.columns if c not in self.key]
        pick = F.min_by if self.keep == "min" else F.max_by
        best = pick(F.struct(*values), F.struct(*self.order)).alias("_v")
        return rows.groupBy(*self.key).agg(best).select(*self.key, "_v.*")

    def read(self, where=None, only: list | None = None) -> DataFrame:
        """The resolved table projected to its public ``columns``."""
        return self.resolved(where, only).select(*(self.columns or [f.name for f in self.schema.fields]))

    # --- compaction ------------------------------------------------------------

    def compact(self, closed, new_root: str) -> "KeyedTable":
        """Write a compacted copy of the table to ``new_root`` in one job: rows
        matching ``closed`` (a Column on the partition column) resolved to one
        version per key, every other row copied unchanged with its batch id.  Keys
        include the partition column, so closed and open rows never compete.
        Resolved rows go to the last committed batch, so that any later batch still
        wins over them, and every batch id stays committed: a stream goes on with
        its next id, and a replayed old batch changes nothing.
        Readers switch to the returned table once it is complete."""
        ids = self.batch_ids()
        compacted_id = ids[-1] if ids else 0
        names = [f.name for f in self.schema.fields]
        closed_rows = self.resolved(closed).select(*names).withColumn(BATCH_COLUMN, F.lit(compacted_id).cast("bigint"))
        open_rows = self.versions().where(~closed).select(*names, BATCH_COLUMN)
        staging = os.path.join(new_root, "_staging", uuid.uuid4().hex)
        parts = ([self.partition] if self.partition else []) + [BATCH_COLUMN]
        closed_rows.unionByName(open_rows).write.partitionBy(*parts).parquet(staging)
        fs = Folders(self.spark, new_root)
        for name in fs.children(staging):
            if name.startswith(f"{parts[0]}="):
                fs.rename(os.path.join(staging, name), os.path.join(new_root, name))
        fs.delete_own(staging)
        for batch_id in ids:
            fs.mkdirs(os.path.join(new_root, "_committed", str(batch_id)))
        return KeyedTable(self.spark, new_root, self.schema, self.key, self.order, self.keep,
                          self.partition, self.columns)
