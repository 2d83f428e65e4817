"""Tables that batches update by key and that are never half replaced.

Rows lie in hash buckets of their key. An update writes the buckets that it
touches to a folder of its own below ``data``. A manifest below ``commits``,
which appears by one rename, then says which folders hold each bucket. An
update that stops earlier changes nothing, and those who read the table keep
the files of the version that they opened. The number of buckets follows the
size of the table.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlens.sources.raw_tables import file_system, table_exists
from claimlens.sources.scratch import scratch_path
from claimlens.tuning import MB, input_bytes

_BUCKET = "_bucket"
_MOST_PARTS = 16  # folders that may hold rows of one bucket before they are written together


@dataclass(frozen=True)
class _Version:
    """What a manifest says; ``parts`` maps each bucket to its folders and the bytes it has there."""

    number: int = 0
    buckets: int = 0
    last_batch: int = -1
    schema: StructType = field(default_factory=StructType)
    parts: dict[int, dict[str, int]] = field(default_factory=dict)

    @property
    def bytes(self) -> int:
        return sum(sum(folders.values()) for folders in self.parts.values())


def replace_rows(key: str) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """For :meth:`KeyedTable.merge`: new rows take the place of those with the same key."""
    def resolve(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        if existing is None:
            return updates
        return existing.join(updates.select(key), key, "left_anti").unionByName(updates)

    return resolve


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` in buckets of about ``bucket_bytes`` by the hash of ``key``.

    One job at a time may update it. Rows without a key are left out.
    """

    path: str
    key: str
    bucket_bytes: int = 256 * MB

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All rows of the current version; none where nothing was written yet."""
        return self._rows(spark, self._version(spark))

    def rows_of(self, keys: DataFrame) -> DataFrame | None:
        """The rows whose key is in ``keys``, read from their buckets only."""
        version = self._version(keys.sparkSession)
        if not version.buckets:
            return None
        rows = self._rows(keys.sparkSession, version, self._touched(keys, version.buckets))
        return rows.join(keys.select(self.key), self.key, "left_semi")

    def merge(self, updates: DataFrame, resolve: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replace the buckets that ``updates`` touches by ``resolve(existing, updates)``.

        ``existing`` has the present rows of these buckets, or is none in a new
        table. Merging a batch again after a stop has to give the same rows.
        """
        spark = updates.sparkSession
        path = scratch_path(spark, "updates")  # read twice, and its size decides on the buckets
        updates.where(F.col(self.key).isNotNull()).write.parquet(path)
        updates = spark.read.schema(updates.schema).parquet(path)
        before = self._version(spark)
        buckets = self._buckets_for(before, input_bytes(spark, path))
        touched = self._touched(updates, buckets)
        if touched:
            if buckets != before.buckets:
                touched = list(before.parts)
            rows = resolve(self._rows(spark, before, touched), updates)
            kept = {b: folders for b, folders in before.parts.items() if b not in set(touched)}
            self._commit(rows, before, buckets, kept, before.last_batch)
        fs, scratch = file_system(spark, path)
        fs.delete(scratch, True)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a stream's batch; a batch that is in the table already is not added again.

        Earlier rows stay where they are, but for every sixteenth batch or so and
        where the table outgrows its buckets.
        """
        spark = rows.sparkSession
        before = self._version(spark)
        if batch_id <= before.last_batch:
            return
        path = scratch_path(spark, "rows")
        rows.where(F.col(self.key).isNotNull()).write.parquet(path)
        rows = spark.read.schema(rows.schema).parquet(path)
        buckets = self._buckets_for(before, input_bytes(spark, path))
        kept = before.parts
        if before.buckets and (buckets != before.buckets or max(map(len, kept.values()), default=0) >= _MOST_PARTS):
            rows, kept = self._rows(spark, before).unionByName(rows), {}
        self._commit(rows, before, buckets, kept, batch_id)
        fs, scratch = file_system(spark, path)
        fs.delete(scratch, True)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(buckets)).cast("int")

    def _touched(self, keys: DataFrame, buckets: int) -> list[int]:
        """Buckets of ``keys``: at most one small number for each bucket of the table."""
        found = keys.where(F.col(self.key).isNotNull()).select(self._bucket(buckets).alias(_BUCKET)).distinct()
        return [row[0] for row in found.collect()]

    def _buckets_for(self, version: _Version, added: int) -> int:
        """As many as before while they hold at most twice their size; else a power of two with room to grow."""
        wanted = (version.bytes + added) / self.bucket_bytes
        if version.buckets and wanted <= 2 * version.buckets:
            return version.buckets
        return 2 ** max(0, math.ceil(math.log2(max(wanted, 1))))

    def _version(self, spark: SparkSession) -> _Version:
        commits = f"{self.path}/commits"
        if not table_exists(spark, commits):
            return _Version()
        fs, folder = file_system(spark, commits)
        last = max((status.getPath().getName() for status in fs.listStatus(folder)), default=None)
        if last is None:
            return _Version()
        found = json.loads(spark.read.text(f"{commits}/{last}", wholetext=True).first()[0])
        return _Version(found["number"], found["buckets"], found["last_batch"], StructType.fromJson(found["schema"]),
                        {int(b): folders for b, folders in found["parts"].items()})

    def _rows(self, spark: SparkSession, version: _Version, buckets: list[int] | None = None) -> DataFrame | None:
        if not version.buckets:
            return None
        wanted = version.parts if buckets is None else [b for b in buckets if b in version.parts]
        paths = [f"{self.path}/data/{folder}/{_BUCKET}={b}" for b in wanted for folder in version.parts[b]]
        if not paths:
            return spark.createDataFrame([], version.schema)
        return spark.read.schema(version.schema).parquet(*paths)

    def _commit(self, rows: DataFrame, before: _Version, buckets: int, kept: dict[int, dict[str, int]], last_batch: int) -> None:
        """Write ``rows`` to a new folder, then name it beside the ``kept`` ones in the next manifest."""
        spark = rows.sparkSession
        folder = uuid.uuid4().hex
        target = f"{self.path}/data/{folder}"
        # Few files a bucket, while a bucket with a frequent key is still written by several tasks.
        placed = rows.withColumn(_BUCKET, self._bucket(buckets)).hint("rebalance", F.col(_BUCKET))
        placed.write.partitionBy(_BUCKET).parquet(target)
        fs, written = file_system(spark, target)
        names = [status.getPath().getName() for status in fs.listStatus(written) if status.isDirectory()]
        each = input_bytes(spark, target) // max(len(names), 1)  # hashing fills buckets evenly
        parts = {b: dict(folders) for b, folders in kept.items()}
        for name in names:
            parts.setdefault(int(name.split("=")[1]), {})[folder] = each
        number = before.number + 1
        manifest = json.dumps({"number": number, "buckets": buckets, "last_batch": last_batch,
                               "schema": rows.schema.jsonValue(), "parts": parts})
        self._publish(spark, f"{number:012d}-{folder}", manifest)

    def _publish(self, spark: SparkSession, name: str, manifest: str) -> None:
        fs, prepared = file_system(spark, f"{self.path}/prepared/{name}")
        out = fs.create(prepared)
        out.write(bytearray(manifest.encode("utf-8")))
        out.close()
        target = file_system(spark, f"{self.path}/commits/{name}")[1]
        fs.mkdirs(target.getParent())
        if not fs.rename(prepared, target):
            raise OSError(f"could not commit {target}")
