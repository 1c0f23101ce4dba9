"""Version resolution, upserts and retention for stored spread points.

A stored point is keyed by ``(measurement, time)``. Every write of a point is
a version carrying the ``batch_id`` that wrote it; the version with the
largest ``batch_id`` is the point's current value. Resolving versions is a
hash aggregate on the point key with a partial step before the shuffle, so a
point written many times costs one row per map task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.schema import DEFAULT_RETENTION_DAYS, METRICS

POINT_KEY = ("measurement", "time")


def resolve_versions(versions: DataFrame, key: Sequence[str] = POINT_KEY, version_col: str = "batch_id") -> DataFrame:
    """One row per key: the columns of its newest version, copied unchanged.

    Versions with equal key and ``version_col`` are copies and count once.
    Older versions never show through, even when the newest holds NULL or
    NaN metrics. Input order does not matter.

    Each column is taken with its own ``max_by(column, version)``: since all
    versions of a key with the newest version are copies, the columns come
    from one row, and fixed-width buffers let Spark use a hash aggregate
    with a partial step rather than sorting every version.
    """
    values = [c for c in versions.columns if c not in key and c != version_col]
    version = F.col(version_col)
    newest = versions.groupBy(*key).agg(
        *[F.max_by(F.col(c), version).alias(c) for c in values],
        F.max(version).alias(version_col),
    )
    return newest.select(*key, *[c for c in versions.columns if c not in key])


def as_utc(ts: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text; naive values are UTC."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def from_micros(us: int) -> dt.datetime:
    """An aware UTC datetime from epoch microseconds, exactly."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(us))


def time_bounds(df: DataFrame, time_col: str = "time") -> tuple[dt.datetime, dt.datetime] | None:
    """Earliest and latest ``time_col`` as aware UTC datetimes, or None for no rows."""
    us = F.unix_micros(F.col(time_col))
    row = df.agg(F.min(us).alias("lo"), F.max(us).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return from_micros(row["lo"]), from_micros(row["hi"])


def retention_cut(as_of: dt.datetime | str, keep_days: int = DEFAULT_RETENTION_DAYS) -> dt.datetime:
    """The earliest time kept: ``as_of`` minus the retention period."""
    return as_utc(as_of) - dt.timedelta(days=keep_days)


def retention_filter(
    as_of: dt.datetime | str, keep_days: int = DEFAULT_RETENTION_DAYS, time_col: str = "time"
) -> Column:
    """Predicate keeping rows at or after the retention cut (a row exactly at the cut stays)."""
    return F.col(time_col) >= F.lit(retention_cut(as_of, keep_days))


def retention(points: DataFrame, as_of: dt.datetime | str, keep_days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Rows whose ``time`` is not older than ``keep_days`` before ``as_of``, unchanged.

    All versions and repeated rows are kept; one period covers every measurement.
    """
    return points.where(retention_filter(as_of, keep_days))


def audit_points(expected: DataFrame, stored: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Times at which ``stored`` disagrees with ``expected``: ``time, status, expected_size, stored_size``.

    Both sides hold one row per ``time`` with the four metrics. ``status`` is ``missing``
    (not stored), ``extra`` (stored only) or ``different``: another count, or a metric
    further off than ``tolerance``. NULL equals only NULL, and NaN only NaN.
    """
    e, s = (df.select("time", *METRICS).alias(name) for df, name in ((expected, "e"), (stored, "s")))
    differs = F.col("e.sample_size") != F.col("s.sample_size")
    for metric in METRICS:
        if metric != "sample_size":
            a, b = F.col(f"e.{metric}"), F.col(f"s.{metric}")
            differs |= ~a.eqNullSafe(b) & F.coalesce(F.abs(a - b) > tolerance, F.lit(True))
    status = (
        F.when(F.col("s.time").isNull(), "missing").when(F.col("e.time").isNull(), "extra").when(differs, "different")
    )
    return (
        e.join(s, F.col("e.time") == F.col("s.time"), "full")
        .select(
            F.coalesce("e.time", "s.time").alias("time"),
            status.alias("status"),
            F.col("e.sample_size").alias("expected_size"),
            F.col("s.sample_size").alias("stored_size"),
        )
        .where(F.col("status").isNotNull())
    )


def changed_points(new: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``new`` that are absent from ``current`` or differ from it in any column.

    Comparison is NULL-safe and treats NaN as equal to NaN, so writing only
    these rows makes a repeated upsert a no-op.
    """
    cols = list(new.columns)
    n = new.select(*[F.col(c).alias(f"_n_{c}") for c in cols])
    c_ = current.select(*[F.col(c).alias(f"_c_{c}") for c in cols])
    cond = [F.col(f"_n_{c}").eqNullSafe(F.col(f"_c_{c}")) for c in cols]
    return n.join(c_, on=cond, how="left_anti").select(*[F.col(f"_n_{c}").alias(c) for c in cols])
