"""Last-good snapshots of raw feeds, and serving a feed set live or from them.

A snapshot is a ZSTD Parquet copy of a raw table in its own version folder.
Which version is current, and when it was taken, lives in a manifest table
next to the copies: one row per (set, member), appended in a single write
per refresh, so a set is switched as a whole and never served mixed.  A feed
that hasn't changed since its last snapshot keeps that copy, told by a
fingerprint of its rows; the manifest only dates it anew.  The
snapshot date travels with the manifest, not with file metadata, so it
survives copying the folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import time
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.sources.sinks import EmptyTableError, append_rows, read_appended, write_table

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = T.StructType([
    T.StructField("set_id", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("taken_at", T.TimestampType(), True),
    T.StructField("committed_ns", T.LongType(), False),
    T.StructField("fingerprint", T.StringType(), True),
])


def fingerprint(df: DataFrame) -> tuple[str, int]:
    """A digest of the columns and rows of a table, whatever their order, and the number of rows."""
    hashed = [F.sum(F.xxhash64(F.lit(seed), *(f"`{c}`" for c in df.columns)).cast("decimal(38,0)")) for seed in (1, 2)]
    *sums, count = df.agg(*hashed, F.count(F.lit(1))).first()
    return hashlib.sha256(repr((df.schema.simpleString(), [str(s) for s in sums], count)).encode()).hexdigest(), count


class SnapshotMissingError(RuntimeError):
    """A fallback was needed but a member has no snapshot."""


class FallbackNotAllowedError(RuntimeError):
    """A table that must load live failed to."""


@dataclass
class Served:
    """One member of a feed set as served to the build."""
    name: str
    frame: DataFrame
    row_count: int
    from_snapshot: bool
    snapshot_as_of: dt.datetime | None


@dataclass
class Version:
    """A written copy of one member."""
    version: str
    path: str
    row_count: int
    fingerprint: str


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def write_version(self, name: str, df: DataFrame) -> Version:
        """A version of ``name`` that holds ``df``: the current one if it does, else a new copy.  Refuses an empty table."""
        digest, count = fingerprint(df)
        if not count:
            raise EmptyTableError(f"{name} has no rows")
        current = self._current(name)
        if current and current["fingerprint"] == digest:
            return Version(current["version"], current["path"], count, digest)
        version = uuid.uuid4().hex[:12]
        path = f"{self.root}/{name}/v={version}"
        write_table(df, path)
        return Version(version, path, count, digest)

    def commit(self, set_id: str, versions: Mapping[str, Version], taken_at: dt.datetime) -> None:
        """Make the given versions current, all in one manifest write."""
        committed = time.time_ns()
        rows = [(set_id, name, v.version, v.path, v.row_count, taken_at, committed, v.fingerprint) for name, v in versions.items()]
        append_rows(self.spark.createDataFrame(rows, MANIFEST_SCHEMA), self.manifest_path)

    def _current(self, name: str) -> Row | None:
        manifest = read_appended(self.spark, self.manifest_path, MANIFEST_SCHEMA)
        return manifest.filter(F.col("table_name") == name).orderBy(F.desc("committed_ns")).first()

    def latest(self, name: str) -> tuple[DataFrame, int, dt.datetime | None]:
        row = self._current(name)
        if row is None:
            raise SnapshotMissingError(f"no snapshot of {name} under {self.root}")
        return self.spark.read.parquet(row["path"]), int(row["row_count"]), row["taken_at"]


def live_or_snapshot(store: SnapshotStore, set_id: str, loaders: Mapping[str, Callable[[], DataFrame]],
                     taken_at: dt.datetime, allowed: Collection[str] | None = None) -> dict[str, Served]:
    """Load every member live, or serve every member from its snapshot.

    Live data is written as new snapshot versions inside the ``try`` (Spark is
    lazy, so a broken feed only fails when it is read); an empty member
    counts as a failure.  On success the whole set is refreshed at once.  On
    any failure every member is served from its last snapshot, with its date;
    a member outside ``allowed`` (when given) may not fall back, and a
    member without a snapshot fails the load.
    """
    try:
        versions = {name: store.write_version(name, load()) for name, load in loaders.items()}
    except Exception as exc:
        blocked = [n for n in loaders if allowed is not None and n not in allowed]
        if blocked:
            raise FallbackNotAllowedError(f"{set_id} failed to load and {blocked} may not fall back") from exc
        log.warning("%s failed to load live (%s); serving snapshots", set_id, exc)
        served = {}
        for name in loaders:
            frame, count, as_of = store.latest(name)
            served[name] = Served(name, frame, count, True, as_of)
        return served
    store.commit(set_id, versions, taken_at)
    return {name: Served(name, store.spark.read.parquet(v.path), v.row_count, False, None) for name, v in versions.items()}


def last_good_loads(attempts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How old each feed's last good snapshot is: ``feed, last_good_at, age_days`` (whole days, rounded down).

    ``attempts`` has ``load_id, feed, ended_at, rows_received, failed``, a row per feed
    and load.  Only a load whose feeds all arrived with rows takes snapshots.  Attempts
    after ``as_of``, or without a feed or time, don't count.  A feed that never loaded well keeps its row.
    """
    counted = attempts.filter(F.col("feed").isNotNull() & (F.col("ended_at") <= F.lit(as_of)))
    arrived = F.coalesce((F.col("rows_received") >= 1) & ~F.isnan("rows_received") & ~F.coalesce("failed", F.lit(False)), F.lit(False))
    loads = counted.groupBy("load_id").agg(F.every(arrived).alias("good"))
    dated = counted.join(loads, counted["load_id"].eqNullSafe(loads["load_id"]))
    last = F.max(F.when(F.col("good"), F.col("ended_at")))
    age = F.floor((F.unix_micros(F.lit(as_of)) - F.unix_micros("last_good_at")) / F.lit(86_400_000_000)).cast("int")
    return dated.groupBy("feed").agg(last.alias("last_good_at")).withColumn("age_days", age)
