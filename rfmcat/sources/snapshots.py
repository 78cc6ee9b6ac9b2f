"""Dated snapshot storage: one complete output per run date.

Layout: ``<root>/date_id=<yyyyMMdd>/run=<stamp>/part-*.parquet``.  Each write
goes to a fresh ``run=`` folder, and Spark's committer writes ``_SUCCESS``
only after every task's files are in place.  A snapshot is the newest
complete run folder of its date, so:

* a stopped write leaves a folder without ``_SUCCESS`` that readers skip;
* re-running a date replaces that date's snapshot atomically, the moment the
  new ``_SUCCESS`` appears, and never touches other dates;
* the previous snapshot of a run is the newest complete one dated before it,
  so a same-day re-run is idempotent.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmcat.runtime import hadoop_fs
from rfmcat.schemas import DETAIL_SNAPSHOT, FLAT_SNAPSHOT

_RUN_PREFIX = "run="


def _run_stamp() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class SnapshotStore:
    """Dated, versioned snapshots of one output table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key_name: str = "date_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.prefix = f"{key_name}="

    # -- listing -----------------------------------------------------------
    def _list(self, path: str) -> list[str]:
        fs, p = hadoop_fs(self.spark, path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def _complete(self, path: str) -> bool:
        fs, p = hadoop_fs(self.spark, f"{path}/_SUCCESS")
        return bool(fs.exists(p))

    def complete_runs(self) -> dict[int, str]:
        """The newest complete run folder of every stored date."""
        found: dict[int, str] = {}
        for name in self._list(self.root):
            if not name.startswith(self.prefix):
                continue
            key = int(name[len(self.prefix):])
            runs = sorted(r for r in self._list(f"{self.root}/{name}") if r.startswith(_RUN_PREFIX))
            for run in reversed(runs):
                path = f"{self.root}/{name}/{run}"
                if self._complete(path):
                    found[key] = path
                    break
        return found

    def dates(self) -> list[int]:
        return sorted(self.complete_runs())

    def latest(self) -> DataFrame:
        """The snapshot with the largest key; empty when nothing is stored."""
        keys = self.dates()
        return self.empty() if not keys else self.read(keys[-1])

    def latest_before(self, date_key: int) -> int | None:
        earlier = [k for k in self.dates() if k < date_key]
        return earlier[-1] if earlier else None

    # -- reading -----------------------------------------------------------
    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self, date_key: int) -> DataFrame:
        path = self.complete_runs().get(date_key)
        if path is None:
            raise FileNotFoundError(f"no complete snapshot for {date_key} under {self.root}")
        return self._read_path(path)

    def _read_path(self, path: str) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(path)
        return df.select([f.name for f in self.schema.fields])

    def read_previous(self, date_key: int) -> DataFrame:
        """The newest complete snapshot dated before ``date_key``; empty on a first run."""
        key = self.latest_before(date_key)
        return self.empty() if key is None else self.read(key)

    def history(self, keys: Sequence[int] | None = None) -> DataFrame:
        """The current snapshots of ``keys``, or of every stored date, stacked."""
        runs = {k: path for k, path in self.complete_runs().items() if keys is None or k in set(keys)}
        if not runs:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(*runs.values()).select(
            [f.name for f in self.schema.fields]
        )

    # -- writing -----------------------------------------------------------
    def write(self, df: DataFrame, date_key: int, max_file_rows: int | None = None) -> str:
        """Write ``df`` as the complete snapshot of ``date_key``; returns its folder."""
        path = f"{self.root}/{self.prefix}{date_key}/{_RUN_PREFIX}{_run_stamp()}"
        out = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        writer = out.write.mode("errorifexists")
        if max_file_rows:
            writer = writer.option("maxRecordsPerFile", int(max_file_rows))
        writer.parquet(path)
        return path


def read_previous_snapshot(spark: SparkSession, root: str, as_of: dt.date, schema: T.StructType) -> DataFrame:
    """The newest complete snapshot under ``root`` dated before ``as_of``; empty on a first run."""
    key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    return SnapshotStore(spark, root, schema).read_previous(key)


def write_flat_snapshot(df: DataFrame, root: str, as_of: dt.date) -> str:
    """Store ``df`` as the complete flat snapshot of ``as_of``."""
    key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    return SnapshotStore(df.sparkSession, root, FLAT_SNAPSHOT).write(df, key)


def write_hierarchy_snapshot(df: DataFrame, root: str, as_of: dt.date, max_rows: int = 4_000_000) -> str:
    """Store ``df`` as the complete hierarchical snapshot of ``as_of``, in files
    of at most ``max_rows`` rows."""
    key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    return SnapshotStore(df.sparkSession, root, DETAIL_SNAPSHOT).write(df, key, max_rows)
