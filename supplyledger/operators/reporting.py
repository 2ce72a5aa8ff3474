"""Building blocks of dashboard queries over a mart.

A report is a filter, a time window, a grouped aggregate and a shaping step
(a share of a total, a pivot, a ranked limit). Each block is a plain
DataFrame function, so a report composes into one lazy plan that Catalyst
optimises as a whole: filters and window bounds become literal predicates,
aggregates run with map-side partial aggregation, and a sort followed by a
limit plans as a distributed top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from supplyledger.functions.dates import add_months, lit_date, lit_timestamp, month_of, month_start
from supplyledger.session import as_utc, shared_work_dir


def apply_filters(df: DataFrame, selections: Mapping[str, Sequence[object]] | None) -> DataFrame:
    """Dashboard selections: OR within a column, AND across columns.

    An empty selection does nothing, a column the dataset lacks is ignored,
    matching is exact, and NULL matches no value.
    """
    if not selections:
        return df
    present = set(df.columns)
    for column, values in selections.items():
        values = list(values or [])
        if column in present and values:
            df = df.where(F.col(column).isin(values))
    return df


def filter_options(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values offered by each filter column: ``(filter_column, value)``."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        ids=[], values=list(columns), variableColumnName="filter_column", valueColumnName="value"
    )
    return long.where(F.col("value").isNotNull()).distinct()


def window_bounds(as_of: datetime, months: int, offset: int = 0, calendar: bool = False) -> tuple[datetime, datetime]:
    """Half-open ``[start, end)`` of a relative time range.

    Rolling: ``[as_of - offset - months, as_of - offset)``. Calendar: the
    same counted in whole months back from the start of ``as_of``'s month.
    """
    anchor = month_start(as_utc(as_of)) if calendar else as_utc(as_of)
    end = add_months(anchor, -offset)
    return add_months(end, -months), end


def _first_date_at_or_after(ts: datetime) -> date:
    d = ts.date()
    midnight = datetime(d.year, d.month, d.day, tzinfo=ts.tzinfo)
    return d if ts == midnight else d + timedelta(days=1)


def time_window(
    df: DataFrame,
    column: str,
    as_of: datetime,
    months: int,
    offset: int = 0,
    calendar: bool = False,
) -> DataFrame:
    """Rows whose ``column`` lies in the relative range of :func:`window_bounds`.

    Date columns are compared with date literals equivalent to the timestamp
    bounds (a date counts as its midnight), which keeps the predicate
    pushable to Parquet.
    """
    start, end = window_bounds(as_of, months, offset, calendar)
    if isinstance(df.schema[column].dataType, DateType):
        lo, hi = lit_date(_first_date_at_or_after(start)), lit_date(_first_date_at_or_after(end))
    else:
        lo, hi = lit_timestamp(start), lit_timestamp(end)
    return df.where((F.col(column) >= lo) & (F.col(column) < hi))


def metric_query(
    df: DataFrame,
    dims: Sequence[str],
    metrics: Mapping[str, Column],
    month_of_column: str | None = None,
) -> DataFrame:
    """Group by the dimensions (and the month of a time column) and evaluate metrics.

    NULL is a group value. With ``month_of_column`` the first output column
    is ``month``, the first day of the calendar month.
    """
    groups: list[Column] = []
    if month_of_column is not None:
        groups.append(month_of(F.col(month_of_column)).alias("month"))
    groups += [F.col(d) for d in dims]
    return df.groupBy(*groups).agg(*[expr.alias(name) for name, expr in metrics.items()])


def contribution(df: DataFrame, value: str, within: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Each row's share of the total of ``value`` over all rows, or within groups.

    The overall total is a one-row aggregate used as a scalar subquery, so no
    single task has to hold every row; shares within groups use a window
    partitioned by the group columns.
    """
    if within:
        total = F.sum(F.col(value)).over(Window.partitionBy(*[F.col(c) for c in within]))
    else:
        total = df.agg(F.sum(F.col(value))).scalar()
    return df.withColumn(name, F.col(value).cast("double") / total.cast("double"))


def _limited(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)


def ranked(df: DataFrame, metric: str, tie_columns: Sequence[str], limit: int | None) -> DataFrame:
    """Descending by ``metric``, ties by ``tie_columns`` ascending (NULL first), then limited (None: all rows)."""
    order = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_columns]
    return _limited(df.orderBy(*order), limit)


def first_rows(df: DataFrame, columns: Sequence[str], limit: int | None) -> DataFrame:
    """The first ``limit`` rows (None: all) by ``columns`` ascending, NULL first."""
    return _limited(df.orderBy(*[F.col(c).asc_nulls_first() for c in columns]), limit)


def flag_runs(df: DataFrame, keys: Sequence[str], order: str, flag: Column) -> DataFrame:
    """Per key: positions, flagged positions and the longest run of consecutive flagged positions.

    A position is a distinct value of ``order`` among a key's rows; it is
    flagged when ``flag`` (0 or 1, NULL counting as 0) is 1 on any of its
    rows. A run ends at a position that is not flagged; a value of ``order``
    with no rows does not end it. Output: ``keys``, ``positions``,
    ``flagged`` and ``longest_run`` (0 without flagged positions).

    Rows are first reduced to one per key and position with a map-side
    partial aggregate, so a key holding a large share of the rows is
    combined inside every input task before it is shuffled. Only those
    per-position rows are then partitioned by the key: the window that
    numbers runs with a running count of unflagged positions and both
    later aggregates group by a superset of it and reuse that
    partitioning. Each window group holds one row per position.
    """
    keys = list(keys)
    rows = df.select(*[F.col(k) for k in keys], F.col(order).alias("_order"),
                     F.coalesce(flag, F.lit(0)).cast("int").alias("_flag"))
    positions = rows.groupBy(*keys, "_order").agg(F.max("_flag").alias("_flag"))
    in_order = Window.partitionBy(*keys).orderBy("_order").rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    numbered = positions.withColumn("_run", F.sum(1 - F.col("_flag")).over(in_order))
    runs = numbered.groupBy(*keys, "_run").agg(F.count(F.lit(1)).alias("_n"), F.sum("_flag").alias("_flagged"))
    return runs.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("positions"),
        F.sum("_flagged").cast("bigint").alias("flagged"),
        F.max("_flagged").cast("bigint").alias("longest_run"),
    )


def pivot_metric(
    df: DataFrame,
    rows: Sequence[str],
    column: str,
    metric: Column,
    values: Sequence[object] | None = None,
) -> DataFrame:
    """Cross-tab: one row per ``rows`` key, one column per value of ``column``, no totals.

    Pass ``values`` to avoid the extra job Spark runs to find them; the number
    of pivot columns must stay small either way.
    """
    grouped = df.groupBy(*rows)
    pivoted = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return pivoted.agg(metric).orderBy(*[F.col(r).asc_nulls_first() for r in rows])


def containing(columns: Sequence[str], text: str) -> Column:
    """Whether any of the columns contains the text anywhere, ignoring case; NULL never does."""
    hits = [F.coalesce(F.lower(F.col(c).cast("string")).contains(text.lower()), F.lit(False)) for c in columns]
    return reduce(Column.__or__, hits)


def row_page(df: DataFrame, order: Sequence[Column], page: int = 1, size: int = 25) -> DataFrame:
    """One page of the sorted rows, with their ``position`` among all (from 1) and the number of ``matches``.

    Rows are dealt into sorted ranges and written once. A row's position is its place in
    its range plus the sizes of the ranges before, so no task sorts or numbers
    everything, however far back the page lies. ``order`` should end with a
    unique column, so that pages neither repeat nor miss a row.
    """
    spark = df.sparkSession
    path = shared_work_dir(spark, "sorted-rows")
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of the id count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranges.withColumns({"_range": F.spark_partition_id(), "_place": place}).write.parquet(path)
    rows = spark.read.schema(f"{_ddl(df)}, _range int, _place bigint").parquet(path)
    before, first, wanted = 0, (page - 1) * size, F.lit(False)
    position = F.lit(None).cast("bigint")
    for number, count in sorted(map(tuple, rows.groupBy("_range").count().collect())):
        if before < first + size and before + count > first:
            here = F.col("_range") == number
            position = F.when(here, F.col("_place") + before + 1).otherwise(position)
            wanted = wanted | here & F.col("_place").between(first - before, first + size - 1 - before)
        before += count
    return rows.where(wanted).select(
        position.alias("position"), F.lit(before).cast("bigint").alias("matches"), *df.columns).orderBy("position")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
