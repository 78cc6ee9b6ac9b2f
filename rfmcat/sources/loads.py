"""A standing table of order lines that grows by one load at a time.

Every load writes into a folder of its own and is then entered in the table's log,
as one small file per load.  Readers take the folders that the log names, so:

* a stopped load is in no log entry and nobody sees its rows;
* a load that is started again writes a new folder and commits that one;
* a load that is already in the log is not repeated, and of two jobs that run the
  same load at once only the first enters it.

Layout: ``<root>/log/<date>.json`` and ``<root>/data/load_date=<date>/attempt=<stamp>/outcome=<...>``.
Accepted and quarantined lines of a load become visible together.  Files are sorted
by day, so that a read of a date range skips most row groups.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmcat.functions.dates import is_valid_key
from rfmcat.runtime import default_parallelism, hadoop_fs
from rfmcat.schemas import ORDER_LINE_COLUMNS, ORDER_LINES

log = logging.getLogger("rfmcat.loads")

ACCEPTED = "accepted"
_LOG = "load_date string, folder string, loaded_to string, accepted long, quarantined long"
_STORED = T.StructType(
    [*ORDER_LINES.fields, T.StructField("load_date", T.DateType()), T.StructField("attempt", T.StringType()), T.StructField("outcome", T.StringType())]
)


@dataclass(frozen=True)
class Load:
    """One committed load: its day, folder, end of its load times, and row counts."""

    load_date: str
    folder: str
    loaded_to: str | None
    accepted: int
    quarantined: int


class StandingLines:
    """The order lines of all committed loads under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def loads(self) -> list[Load]:
        """The committed loads by date; one row each."""
        fs, path = hadoop_fs(self.spark, f"{self.root}/log")
        if not fs.exists(path):
            return []
        rows = self.spark.read.schema(_LOG).json(f"{self.root}/log").collect()
        return sorted((Load(**row.asDict()) for row in rows), key=lambda load: load.load_date)

    # -- loading -----------------------------------------------------------
    def load(self, lines: DataFrame, day: dt.date, until: dt.datetime | None = None, slices: int | None = None) -> Load:
        """Add the lines loaded at the source since the last load before ``day``.

        ``until`` ends the load times taken (default: midnight UTC at the end of
        ``day``).  Lines without a load time belong to the first load.  Lines whose
        date is missing or not a real day are set aside with the reason.  Returns
        the log entry, which is the old one if ``day`` was loaded before.
        """
        until = until or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        known = self.loads()
        for load in known:
            if load.load_date == day.isoformat():
                log.info("load %s is complete already", day)
                return load
        earlier = [load.loaded_to for load in known if load.load_date < day.isoformat()]
        new = F.col("loaded_at") < F.lit(until)
        new = new & (F.col("loaded_at") >= F.lit(dt.datetime.fromisoformat(earlier[-1]))) if earlier else new | F.col("loaded_at").isNull()
        folder = f"load_date={day}/attempt={uuid.uuid4().hex}"
        self._write(lines.where(new), folder, slices)
        counts = {row[0]: row[1] for row in self._read([folder]).groupBy("outcome").count().collect()}
        accepted = counts.pop(ACCEPTED, 0)
        return self._commit(Load(day.isoformat(), folder, until.isoformat(), accepted, sum(counts.values())))

    def _write(self, lines: DataFrame, folder: str, slices: int | None) -> None:
        outcome = F.when(is_valid_key("date_id"), ACCEPTED).when(F.col("date_id").isNull(), "missing_date").otherwise("invalid_date")
        typed = lines.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_LINES.fields]).withColumn("outcome", outcome)
        # A hash in the sort key spreads a very large day over several tasks.
        spread = F.xxhash64(*ORDER_LINE_COLUMNS)
        by_day = typed.repartitionByRange(slices or default_parallelism(self.spark), "outcome", "date_id", spread)
        by_day.sortWithinPartitions("outcome", "date_id").write.partitionBy("outcome").parquet(f"{self.root}/data/{folder}")

    def _commit(self, load: Load) -> Load:
        """Enter a load in the log, unless another job has entered the same one."""
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        fs, entry = hadoop_fs(self.spark, f"{self.root}/log/{load.load_date}.json")
        draft = jvm.org.apache.hadoop.fs.Path(f"{self.root}/log/.{uuid.uuid4().hex}")
        with_text = fs.create(draft)
        with_text.write(bytearray(json.dumps(asdict(load)).encode()))
        with_text.close()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(entry).toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        keep_existing = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            files.rename(fs.makeQualified(draft), fs.makeQualified(entry), keep_existing)
        except Exception:
            if not fs.exists(entry):
                raise
            fs.delete(draft, False)
            log.info("load %s was completed by another job", load.load_date)
            return next(known for known in self.loads() if known.load_date == load.load_date)
        log.info("load %s: accepted %d order lines, quarantined %d", load.load_date, load.accepted, load.quarantined)
        return load

    # -- reading -----------------------------------------------------------
    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], _STORED)
        base = f"{self.root}/data"
        return self.spark.read.schema(_STORED).option("basePath", base).parquet(*[f"{base}/{folder}" for folder in folders])

    def _until(self, day: dt.date | None) -> DataFrame:
        return self._read([load.folder for load in self.loads() if day is None or load.load_date <= day.isoformat()])

    def read(self, day: dt.date | None = None) -> DataFrame:
        """Accepted lines with their ``load_date``, of all loads or those up to ``day``."""
        return self._until(day).where(F.col("outcome") == ACCEPTED).select(*ORDER_LINE_COLUMNS, "load_date")

    def quarantine(self, day: dt.date | None = None) -> DataFrame:
        """Lines set aside, with the ``reason`` and their ``load_date``."""
        return self._until(day).where(F.col("outcome") != ACCEPTED).select(*ORDER_LINE_COLUMNS, F.col("outcome").alias("reason"), "load_date")
