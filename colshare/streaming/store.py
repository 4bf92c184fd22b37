"""Keyed tables that a stream updates, all switched to their next version in one step.

A table is a list of segments, folders of Parquet files that never change. An update writes the new
rows of some keys as one more segment; the row that counts for a key is that of the latest segment.
When a segment has outgrown half of the one before, both are merged, so a table of n rows has
about log(n) segments, and a row is rewritten about as many times.

The file ``versions/<n>`` names the segments of all tables. It appears by a rename after everything
that it names is written. A run that stops before that leaves the last version as it was, and some
segments that nothing refers to. One stream may write below a folder at a time; a second one fails when
it finds its version taken.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTables:
    """The tables below ``root``, as of the latest version."""

    def __init__(self, spark: SparkSession, root: str, made: set[str] | None = None):
        self.spark, self.root = spark, root
        self.version, self.segments = 0, {}
        # Segments that this run wrote, and those that the next version doesn't need.
        self.made = set() if made is None else made
        self.unused: list[str] = []
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        folder = self._path(f"{root}/versions")
        if self._files.exists(folder):
            names = [s.getPath().getName() for s in self._files.listStatus(folder)]
            self.version = max((int(n) for n in names if n.isdigit()), default=0)
        if self.version:
            stream = self._files.open(self._path(f"{root}/versions/{self.version}"))
            self.segments = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()

    def segments_of(self, name: str) -> DataFrame | None:
        """All rows of a table's segments, older ones of a key included; None if there is no such table."""
        paths = [path for path, _ in self.segments.get(name, [])]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, name: str, keys: Sequence[str], among: DataFrame | None = None) -> DataFrame | None:
        """The table's rows, or those whose key columns in ``among`` occur there. None if there is no such table."""
        rows = self.segments_of(name)
        if rows is None:
            return None
        if among is not None:
            rows = rows.join(among.distinct(), among.columns, "left_semi")
        return _latest(rows, keys).drop("_version")

    def put(self, name: str, keys: Sequence[str], rows: DataFrame) -> DataFrame:
        """Add or replace rows by key in the next version, and return what was written. ``rows`` has one row per key."""
        path = self._write(name, rows.withColumn("_version", F.lit(self.version + 1)))
        added = self.spark.read.parquet(path)
        size, older = added.count(), list(self.segments.get(name, []))
        if size == 0 and older:
            self.unused.append(path)
            return added.drop("_version")
        merge = []
        while older and older[-1][1] < 2 * size:
            merge.append(older.pop())
            size += merge[-1][1]
        if merge:
            every = self.spark.read.parquet(path, *[p for p, _ in merge])
            whole = self._write(name, _latest(every, keys))
            self.segments[name] = [*older, [whole, self.spark.read.parquet(whole).count()]]
            self.unused += [path, *[p for p, _ in merge]]
        else:
            self.segments[name] = [*older, [path, size]]
        return added.drop("_version")

    def _write(self, name: str, rows: DataFrame) -> str:
        path = f"{self.root}/{name}/{self.version + 1}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        self.made.add(path)
        return path

    def commit(self) -> None:
        """Switch all tables to what was put since the last version."""
        number = self.version + 1
        draft, final = self._path(f"{self.root}/drafts/{uuid.uuid4().hex}"), self._path(f"{self.root}/versions/{number}")
        out = self._files.create(draft)
        out.write(bytearray(json.dumps(self.segments), "utf-8"))
        out.close()
        self._files.mkdirs(final.getParent())
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another run has written version {number} of {self.root}")
        self.version = number

    def remove(self, segments: Sequence[str]) -> None:
        """Remove those of ``segments`` that this run made; others stay."""
        for path in self.made.intersection(segments):
            remove_folder(self.spark, path)
            self.made.discard(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each key, that of the highest version. Keys may be NULL."""
    rest = F.struct("_version", *[c for c in rows.columns if c not in [*keys, "_version"]])
    return rows.groupBy(*keys).agg(F.max_by(rest, "_version").alias("_row")).select(*keys, "_row.*")
