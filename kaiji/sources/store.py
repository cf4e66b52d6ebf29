"""Storage of product tables that never deletes or overwrites a file.

A stored table is a row of immutable Parquet versions.  A version is either the
whole table or only the rows of one upsert or append; reading takes the newest
whole version and the rows added since, and of an upserted key the rows of the
newest version that has it (merge on read).  So a run writes only its own rows,
and a failed or repeated write leaves what was stored intact.  Streaming jobs
keep append-only tables in the same way, tagged with the batch id.  When
``MAX_PARTS`` versions have piled up, the next run first writes the table as one
whole version, so reading never merges more than that.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiji.session import fresh_dir

# v<number>, "-add" if it holds only a run's own rows, their key columns, the attempt.
_VERSION = re.compile(r"^v(\d{8})(-add)?((?:\.\w+)*)-[0-9a-f]+$")
MAX_PARTS = 16
# Written when the rows are complete and their keys known to be unique.
_CHECKED = "_CHECKED"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared work folder and read back.

    Later stages read the files, so losing an executor repeats only its own
    tasks and a table used several times is computed once.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


class Version(NamedTuple):
    path: str
    added: bool
    keys: tuple[str, ...]


class ProductStore:
    """Versioned product tables under ``root`` (``<root>/<table>/v00000001-<attempt>``, …)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _complete(self, table: str) -> dict[int, Version]:
        path, fs = self._fs(f"{self.root}/{table}")
        if not fs.exists(path):
            return {}
        found: dict[int, Version] = {}
        for status in fs.listStatus(path):
            m = _VERSION.match(status.getPath().getName())
            where = status.getPath().toString()
            if m and fs.exists(self._fs(f"{where}/{_CHECKED}")[0]):
                found.setdefault(int(m[1]), Version(where, bool(m[2]), tuple(m[3].split(".")[1:])))
        return found

    def versions(self, table: str) -> list[int]:
        return sorted(self._complete(table))

    def read(self, table: str, upto: int | None = None) -> DataFrame | None:
        """The table as of version ``upto`` (default: the newest), or None when it has none."""
        complete = self._complete(table)
        numbers = [n for n in sorted(complete) if upto is None or n <= upto]
        if not numbers:
            return None
        start = max((n for n in numbers if not complete[n].added), default=numbers[0])
        parts = [(n, complete[n]) for n in numbers if n >= start]
        if len(parts) == 1:
            return self.spark.read.parquet(parts[0][1].path)
        rows = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            [self.spark.read.parquet(version.path).withColumn("__version", F.lit(n)) for n, version in parts],
        )
        keys = parts[-1][1].keys
        if keys:
            newest = rows.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.max("__version").alias("__newest"))
            same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
            rows = rows.join(newest, same & (F.col("__version") == F.col("__newest")), "left_semi")
        return rows.drop("__version")

    def _compact(self, table: str) -> None:
        """Write the table as one whole version once ``MAX_PARTS`` versions have to be merged on reading."""
        complete = self._complete(table)
        whole = max((n for n in complete if not complete[n].added), default=0)
        if sum(n >= whole for n in complete) >= MAX_PARTS:
            self.replace(table, self.read(table))

    def _write(
        self, table: str, rows: DataFrame, version: int | None, added: bool, keys: Sequence[str] = (), unique: bool = False
    ) -> DataFrame:
        if added and version is None:
            self._compact(table)
        complete = self._complete(table)
        target = version if version is not None else max(complete, default=0) + 1
        if target not in complete:
            kind = "-add" + "".join(f".{key}" for key in keys) if added else ""
            out = f"{self.root}/{table}/v{target:08d}{kind}-{uuid.uuid4().hex[:12]}"
            rows.write.parquet(out)
            if keys and not unique and not self.spark.read.parquet(out).groupBy(*keys).count().filter("count > 1").isEmpty():
                raise ValueError(f"duplicate key {tuple(keys)} in the rows for {table}")
            marker, fs = self._fs(f"{out}/{_CHECKED}")
            fs.create(marker).close()
        return self.read(table, target)

    def upsert(self, table: str, batch: DataFrame, keys: Sequence[str], version: int | None = None, unique: bool = False) -> DataFrame:
        """Add ``batch``, whose rows replace stored ones with the same key, and return the table.

        Fails if a key occurs twice in the batch; ``unique`` leaves that check
        out for rows that were just grouped by their keys.  ``version`` pins the
        version number: a retried micro-batch whose version is already complete
        returns it instead of writing again.
        """
        return self._write(table, batch, version, True, keys if set(keys) <= set(batch.columns) else (), unique)

    def merge(self, table: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert those of ``rows`` that differ from the stored ones; the same rows again write nothing."""
        current = self.read(table)
        if current is not None:
            rows = stored(rows.subtract(current.select(*rows.columns)), f"{table}-changes")
            if rows.isEmpty():
                return current
        return self.upsert(table, rows, keys)

    def replace(self, table: str, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``rows`` as the whole next version (or the pinned one, unless it is complete)."""
        return self._write(table, rows, version, False)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to the table (an empty batch changes nothing)."""
        current = self.read(table)
        return current if current is not None and rows.isEmpty() else self._write(table, rows, None, True)


BATCH = "batch"


def append_batch(path: str, rows: DataFrame, batch_id: int) -> None:
    """Append one micro-batch's rows to an append-only table, tagged with the batch id.

    Nothing is ever deleted or overwritten.  A batch that runs again after a
    restart appends the same rows under the same id, which ``read_latest``
    collapses, so the table's current state is unchanged.
    """
    rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH).parquet(path)


def read_latest(spark: SparkSession, path: str, schema, keys: Sequence[str]) -> DataFrame:
    """The current state of an append-only table: per key, the row of the latest batch (merge on read)."""
    from pyspark.sql import types as T

    keys = list(keys)
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(with_batch).parquet(path)
    others = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("__row"))
    return latest.select(*keys, "__row.*").select(*[f.name for f in schema.fields])
