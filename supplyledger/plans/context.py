"""A reporting context: the staging tables and marts of one change log.

The context reads the input tables of a folder lazily and builds each staging
table and mart at most once. By default every built table is written as
Parquet into a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and read back, the way a warehouse materialises
its facts and marts:

* a report then plans over a Parquet scan of the built mart, with filters
  pushed into the scan and only the columns it reads, instead of analysing
  the whole lineage from the change log on every query;
* the lineage is cut, so losing an executor loses nothing that has to be
  recomputed from the log.

``materialize="memory"`` persists in executor memory (spilling to disk)
instead, and ``materialize="none"`` keeps plain lazy plans.

Contexts are kept per (session, folder, as_of) so that repeated queries in one
application share the same built tables, until the log in the folder changes.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from supplyledger.plans import marts as M
from supplyledger.plans.staging import STAGING_SPECS, all_winners, staging_from_winners
from supplyledger.session import (
    DEFAULT_AS_OF,
    as_utc,
    read_table,
    remove_own_folder,
    shared_work_dir,
    table_path,
    use_utc,
)
from supplyledger.sources.lookups import load_tracer_products
from supplyledger.sources.publish import read_published

MART_NAMES = (
    "mart_facility_directory",
    "mart_requisition_summary",
    "mart_stock_status",
    "mart_adjustments",
    "mart_reporting_status",
    "mart_non_reporting_facilities",
    "mart_logistics_summary",
    "mart_requisition_by_region",
    "mart_tracer_stock_status",
)


SHARED_DIMENSIONS = {
    "facility_chain": M.build_facility_chain,
    "period_dimension": M.build_period_dimension,
}


class _LazyStaging(Mapping[str, DataFrame]):
    """Staging tables and shared dimension groups, built on first use."""

    def __init__(self, ctx: ReportingContext) -> None:
        self._ctx = ctx

    def __getitem__(self, name: str) -> DataFrame:
        if name in SHARED_DIMENSIONS:
            return self._ctx.dimension(name)
        return self._ctx.staging(name)

    def __iter__(self) -> Iterator[str]:
        return iter([*STAGING_SPECS, *SHARED_DIMENSIONS])

    def __len__(self) -> int:
        return len(STAGING_SPECS) + len(SHARED_DIMENSIONS)


class ReportingContext:
    """Staging tables and marts of the change log in ``tables_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        as_of: datetime = DEFAULT_AS_OF,
        persist: bool = True,
        change_log: DataFrame | None = None,
        tracer_products: DataFrame | None = None,
        materialize: str = "table",
        published: str | None = None,
    ) -> None:
        if materialize not in ("table", "memory", "none"):
            raise ValueError(f"unknown materialize mode {materialize!r}")
        use_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_utc(as_of)
        self.materialize = materialize if persist else "none"
        self.published = published
        self._work: str | None = None
        self._change_log = change_log
        self._tracer_products = tracer_products
        self._built: dict[str, DataFrame] = {}
        self._building: dict[str, threading.Lock] = {}
        self._lock = threading.RLock()
        self.stg: Mapping[str, DataFrame] = _LazyStaging(self)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def change_log(self) -> DataFrame:
        if self._change_log is None:
            self._change_log = self.table("change_log")
        return self._change_log

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` under this context's folder and return a scan of it."""
        with self._lock:
            if self._work is None:
                self._work = shared_work_dir(self.spark, "reporting")
            path = f"{self._work}/{name}"
        writer = df.write.mode("errorifexists")
        if partition_by is not None:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _memo(self, name: str, build, partition_by: str | None = None) -> DataFrame:
        """Build ``name`` once; callers of other names are not held up meanwhile.

        Each name has its own lock, so independent tables can be built from
        several threads at once while a second caller of the same name waits
        for the first build.
        """
        with self._lock:
            if name in self._built:
                return self._built[name]
            lock = self._building.setdefault(name, threading.Lock())
        with lock:
            with self._lock:
                if name in self._built:
                    return self._built[name]
            df = build()
            if self.materialize == "table":
                df = self._write(name, df, partition_by)
            elif self.materialize == "memory":
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            with self._lock:
                self._built[name] = df
            return df

    def build_all(self, staging: Iterable[str] | None = None, marts: Iterable[str] | None = None,
                  threads: int = 4) -> None:
        """Build the given staging tables and marts (default: all), several at a time.

        The ranking pass runs first; then the staging tables, which only read
        its output, are written by concurrent Spark jobs, and then the marts,
        where a mart that reads another waits for it. Running a few small
        jobs side by side keeps the cluster busy while each job's fixed
        scheduling cost is paid.
        """
        staging = list(STAGING_SPECS if staging is None else staging)
        marts = list(MART_NAMES if marts is None else marts)
        self.winners()
        with ThreadPoolExecutor(max_workers=threads) as pool:
            list(pool.map(self.staging, staging))
            list(pool.map(self.dimension, SHARED_DIMENSIONS))
            list(pool.map(self.mart, marts))

    def winners(self) -> DataFrame:
        """Winning events of every key of every captured table (one ranking pass).

        Written partitioned by topic, so typing one staging table reads only
        that table's winners.
        """
        return self._memo("winners", lambda: all_winners(self.change_log), partition_by="_topic")

    def staging(self, name: str) -> DataFrame:
        spec = STAGING_SPECS[name]
        return self._memo(name, lambda: staging_from_winners(self.winners(), spec))

    def dimension(self, name: str) -> DataFrame:
        """A dimension group shared by several marts (facility chain, periods)."""
        return self._memo(name, lambda: SHARED_DIMENSIONS[name](self.stg))

    def tracer_products(self) -> DataFrame:
        def build() -> DataFrame:
            if self._tracer_products is not None:
                return self._tracer_products
            return load_tracer_products(self.spark, table_path(self.tables_dir, "tracer_products"))

        return self._memo("tracer_products", build)

    def mart(self, name: str) -> DataFrame:
        """A mart built from the log, or with ``published`` the checked version served from that folder."""
        if self.published is not None:
            return read_published(self.spark, self.published, name)
        builders = {
            "mart_facility_directory": lambda: M.mart_facility_directory(self.stg),
            "mart_requisition_summary": lambda: M.mart_requisition_summary(self.stg),
            "mart_stock_status": lambda: M.mart_stock_status(self.stg, self.as_of),
            "mart_adjustments": lambda: M.mart_adjustments(self.stg, self.as_of),
            "mart_reporting_status": lambda: M.mart_reporting_status(self.stg, self.as_of),
            "mart_non_reporting_facilities": lambda: M.mart_non_reporting_facilities(
                self.mart("mart_reporting_status")),
            "mart_logistics_summary": lambda: M.mart_logistics_summary(self.mart("mart_stock_status")),
            "mart_requisition_by_region": lambda: M.mart_requisition_by_region(
                self.mart("mart_requisition_summary"), self.mart("mart_facility_directory")),
            "mart_tracer_stock_status": lambda: M.mart_tracer_stock_status(
                self.mart("mart_stock_status"), self.tracer_products()),
        }
        return self._memo(name, builders[name])

    def release(self) -> None:
        """Drop everything this context built, including the folder it wrote."""
        with self._lock:
            self._building.clear()
            if self.materialize == "memory":
                for df in self._built.values():
                    df.unpersist()
            self._built.clear()
            if self._work is not None:
                remove_own_folder(self.spark, self._work)
                self._work = None


_CONTEXTS: dict[tuple[int, str, datetime], tuple[tuple[int, ...], ReportingContext]] = {}
_CONTEXTS_LOCK = threading.Lock()


def log_state(spark: SparkSession, tables_dir: str) -> tuple[int, ...]:
    """Size, number of files and time of change of the stored change log."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, "change_log"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return ()
    summary = files.getContentSummary(path)
    return summary.getLength(), summary.getFileCount(), files.getFileStatus(path).getModificationTime()


def shared_context(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> ReportingContext:
    """The context of ``tables_dir`` shared by all queries of this session while its log stays the same.

    Tables built from an earlier log are left in place, as DataFrames handed
    out before may still read them.
    """
    key = (id(spark), tables_dir.rstrip("/"), as_utc(as_of))
    state = log_state(spark, tables_dir)
    with _CONTEXTS_LOCK:
        known, ctx = _CONTEXTS.get(key, (None, None))
        if ctx is None or ctx.spark is not spark or known != state:
            ctx = ReportingContext(spark, tables_dir, as_of)
            _CONTEXTS[key] = (state, ctx)
        return ctx
