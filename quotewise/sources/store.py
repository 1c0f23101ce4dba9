"""The time-series store: spread points kept as Parquet, partitioned by day.

Layout: ``<folder>/day=YYYY-MM-DD/part-*.parquet``. Every write appends point
versions, each row carrying a ``batch_id``; readers resolve versions, the
largest ``batch_id`` of a point winning. Time-range reads prune whole days.

At first the folder is the store's own path. :meth:`PointStore.compact` and
:meth:`PointStore.expire` write fresh folders and then switch to them with one small
record in ``<path>/_places``, which every read and write looks up. Readers see
the old or the whole new store. The folders left behind stay for readers that still
use them; delete them when those are done (:meth:`PointStore.left_behind`).

Streams and batch upserts may share a store: all take their ``batch_id`` from
the clock, in microseconds, so the newest write wins whoever made it. Versions that
were stored with numbers ahead of the clock are noted in ``<path>/_ahead``, and later writes
get higher ones. The clocks of the machines that run the writers must agree to within the
time between two writes of one point. ``<path>/_batches`` remembers the number of
every micro-batch: one replayed after a failure is stored under its first
number again, and its copies resolve away.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.functions.quotes import utc_day
from quotewise.operators.store import as_utc, changed_points, resolve_versions, retention_cut, time_bounds
from quotewise.schema import DEFAULT_RETENTION_DAYS, POINT_SCHEMA, VERSION_SCHEMA
from quotewise.sources.files import read_if_present, rebalanced_for_write

_STORED_SCHEMA = T.StructType(list(VERSION_SCHEMA.fields) + [T.StructField("day", T.DateType())])
#: Where a store is: the folder that takes writes, and those to read, each from a first day on.
_PLACES_SCHEMA = "number long, folder string, read array<struct<folder: string, first_day: date>>"
POINT_COLUMNS = tuple(POINT_SCHEMA.fieldNames())
VERSION_COLUMNS = tuple(VERSION_SCHEMA.fieldNames())


def _now() -> int:
    return time.time_ns() // 1000


class PointStore:
    """A bucket of spread points on a shared file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # Writing -----------------------------------------------------------

    def write_versions(self, versions: DataFrame) -> None:
        """Append rows that already carry their ``batch_id``, into their UTC day."""
        highest = versions.agg(F.max("batch_id")).first()[0]
        if highest is not None and highest >= _now():
            self._record("_ahead", "version long", (highest,))
        self._write(versions)

    def _write(self, versions: DataFrame) -> None:
        folder = self._places()["folder"]
        self._write_to(folder, versions)
        # If the store was switched meanwhile, the new folders may lack these rows.
        while folder != (folder := self._places()["folder"]):
            self._write_to(folder, versions)

    def _write_to(self, folder: str, versions: DataFrame) -> None:
        rows = versions.select(*VERSION_COLUMNS).withColumn("day", utc_day("time"))
        quarter = F.floor(F.hour("time") / 6)
        rows = rebalanced_for_write(rows, "day", spread=quarter)
        rows.write.mode("append").partitionBy("day").parquet(self.path + folder)

    def _append(self, points: DataFrame, version: int) -> None:
        self._write(points.select(*POINT_COLUMNS).withColumn("batch_id", F.lit(version).cast("bigint")))

    def _record(self, place: str, schema: str, row: tuple) -> None:
        """One row in one new file, which readers see whole or not at all."""
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{self.path}/{place}")

    def _next_version(self) -> int:
        """A number above those of all stored versions."""
        ahead = read_if_present(self.spark, f"{self.path}/_ahead", "version long").agg(F.max("version")).first()[0]
        now = _now()
        if ahead is None or ahead < now:
            return now
        self._record("_ahead", "version long", (ahead + 1,))
        return ahead + 1

    def write_batch(self, points: DataFrame, batch_id: int, writer: str = "") -> None:
        """Store the points of micro-batch ``batch_id`` of the stream ``writer`` (its checkpoint, say)."""
        name = hashlib.sha256(writer.encode()).hexdigest()[:32]
        place = f"_batches/writer={name}/batch={int(batch_id)}"
        seen = read_if_present(self.spark, f"{self.path}/{place}", "version long").first()
        version = seen["version"] if seen else self._next_version()
        if not seen:
            self._record(place, "version long", (version,))
        self._append(points, version)

    def upsert(self, points: DataFrame) -> int | None:
        """Merge ``points`` (one row per point) into the store by measurement and time.

        Only points that are new or differ from their current value are
        written, as one new batch. An upsert repeated with the same points
        finds nothing changed and writes nothing. Returns the ``batch_id``
        written, or None. Only the stored days within the points' time range
        are read.
        """
        # Points are aggregates, small next to their input; keep them for the
        # several passes below.
        points = points.select(*POINT_COLUMNS).persist()
        cached = [points]
        try:
            bounds = time_bounds(points)
            if bounds is None:
                return None
            in_range = self.current(start=bounds[0], stop=bounds[1], inclusive_stop=True)
            changed = changed_points(points, in_range.select(*POINT_COLUMNS)).persist()
            cached.append(changed)
            if changed.isEmpty():
                return None
            version = self._next_version()
            self._append(changed, version)
            return version
        finally:
            for df in cached:
                df.unpersist()

    # Reading -----------------------------------------------------------

    def versions(
        self,
        start: dt.datetime | str | None = None,
        stop: dt.datetime | str | None = None,
        inclusive_stop: bool = False,
        days: list[dt.date] | None = None,
    ) -> DataFrame:
        """Every stored version, optionally within ``[start, stop)`` and the given UTC ``days``.

        Days outside the range or the list are pruned without being read.
        """
        df = self._rows(self._places()["read"])
        if days is not None:
            df = df.where(F.col("day").isin(list(days)))
        if start is not None:
            lo = as_utc(start)
            df = df.where((F.col("day") >= F.lit(lo.date())) & (F.col("time") >= F.lit(lo)))
        if stop is not None:
            hi = as_utc(stop)
            df = df.where(F.col("day") <= F.lit(hi.date()))
            df = df.where(F.col("time") <= F.lit(hi)) if inclusive_stop else df.where(F.col("time") < F.lit(hi))
        return df.select(*VERSION_COLUMNS)

    def current(
        self,
        start: dt.datetime | str | None = None,
        stop: dt.datetime | str | None = None,
        measurement: str | None = None,
        inclusive_stop: bool = False,
        days: list[dt.date] | None = None,
    ) -> DataFrame:
        """One row per point: its newest version, with the ``batch_id`` that wrote it."""
        versions = self.versions(start, stop, inclusive_stop, days)
        if measurement is not None:
            versions = versions.where(F.col("measurement") == F.lit(measurement))
        return resolve_versions(versions)

    def retained(self, as_of: dt.datetime | str, keep_days: int, measurement: str | None = None) -> DataFrame:
        """Current points not older than ``keep_days`` before ``as_of``."""
        return self.current(start=retention_cut(as_of, keep_days), measurement=measurement)

    # Maintenance, one job at a time -------------------------------------

    def compact(self, as_of: dt.datetime | str | None = None, keep_days: int = DEFAULT_RETENTION_DAYS) -> None:
        """Rewrite the store with one version of each point: its current one, under its ``batch_id``.

        With ``as_of``, points older than ``keep_days`` before it are left out. Streams and
        upserts may go on meanwhile, and streams may replay their last micro-batch afterwards.
        """
        rows = self._switch_writes()
        if as_of is not None:
            rows = rows.where(F.col("time") >= F.lit(retention_cut(as_of, keep_days)))
        self._switch_reads([], resolve_versions(rows.select(*VERSION_COLUMNS)))

    def expire(self, as_of: dt.datetime | str, keep_days: int = DEFAULT_RETENTION_DAYS) -> None:
        """Remove every version older than ``keep_days`` before ``as_of``; the others stay as they are.

        Only the day of the cut is rewritten. Later days are read from where they are.
        """
        cut = retention_cut(as_of, keep_days)
        next_day = cut.date() + dt.timedelta(days=1)
        rows = self._switch_writes()
        kept = [(p["folder"], max(next_day, p["first_day"] or next_day)) for p in self._places()["read"]]
        self._switch_reads(kept, rows.where((F.col("day") == F.lit(cut.date())) & (F.col("time") >= F.lit(cut))))

    def left_behind(self) -> list[str]:
        """Folders that no read or write uses any more, other than those that began a moment ago."""
        records = read_if_present(self.spark, f"{self.path}/_places", _PLACES_SCHEMA)
        used = {p["folder"] for p in self._places()["read"]}
        ever = {row[0] for row in records.select(F.explode("read.folder")).distinct().collect()}
        return sorted(self.path + folder for folder in ever - used)

    def _places(self) -> Row:
        records = read_if_present(self.spark, f"{self.path}/_places", _PLACES_SCHEMA)
        newest = records.orderBy(F.desc("number")).first()
        return newest or Row(number=0, folder="", read=[Row(folder="", first_day=None)])

    def _rows(self, places: Iterable[Row]) -> DataFrame:
        def rows(place: Row) -> DataFrame:
            found = read_if_present(self.spark, self.path + place["folder"], _STORED_SCHEMA)
            return found if place["first_day"] is None else found.where(F.col("day") >= F.lit(place["first_day"]))

        return reduce(DataFrame.unionByName, map(rows, places))

    def _switch_writes(self) -> DataFrame:
        """Send writes to a fresh folder, which readers read as well; all rows stored before that."""
        before = self._places()
        fresh = f"/_folders/{uuid.uuid4().hex}"
        self._record("_places", _PLACES_SCHEMA, (before["number"] + 1, fresh, [*before["read"], (fresh, None)]))
        return self._rows(before["read"])

    def _switch_reads(self, kept: list[tuple[str, dt.date]], rows: DataFrame) -> None:
        """Save ``rows`` and read them, the places in ``kept`` and what was written since, in place of all before."""
        now = self._places()
        fresh = f"/_folders/{uuid.uuid4().hex}"
        self._write_to(fresh, rows)
        kept = [place for place in kept if place[0] != now["folder"]]
        read = [*kept, (fresh, None), (now["folder"], None)]
        self._record("_places", _PLACES_SCHEMA, (now["number"] + 1, now["folder"], read))
