"""Shared plumbing: per-text columns over Arrow batches, and tables kept in the shared folder."""

from __future__ import annotations

import ctypes
import functools
import inspect
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyledger.session import remove_own_folder, shared_work_dir

# Bytes of rows that Spark hands to a Python worker at once; one longer row still goes whole.
BATCH_BYTES = 1 << 20
# Rows that a Parquet scan decodes at once.
SCAN_ROWS = 512
# Bytes of rows that a task gathers before it writes them to a stored table.
ROW_GROUP_BYTES = 16 << 20
# Bits that mark which ids a table may hold, in words of 64.
LISTED_BITS = 1 << 24
# Folders written by the functions that are running and keep only their result.
_passing: list[list[str]] = []


def use_small_batches(spark: SparkSession) -> None:
    """Let scans and Python workers take few rows at once from here on in this session.

    Spark otherwise decodes 4,096 rows and hands over 10,000, which is tens to hundreds of
    megabytes where texts are long. The executor holds such blocks several times over, outside
    its heap too, and keeps the memory afterwards. Smaller limits of the session stay.
    """
    handed, scanned = "spark.sql.execution.arrow.maxBytesPerBatch", "spark.sql.parquet.columnarReaderBatchSize"
    if not 0 < _bytes(spark.conf.get(handed)) <= BATCH_BYTES:
        spark.conf.set(handed, str(BATCH_BYTES))
    if int(spark.conf.get(scanned)) > SCAN_ROWS:
        spark.conf.set(scanned, str(SCAN_ROWS))


def _bytes(size: str) -> int:
    """A size setting such as ``64MB`` or ``1024`` in bytes."""
    number = size.rstrip("bBkKmMgGtT")
    unit = size[len(number) :].lower().rstrip("b")
    return int(number) << {"": 0, "k": 10, "m": 20, "g": 30, "t": 40}[unit]


def with_text_results(
    docs: DataFrame,
    text_col: str,
    results: str,
    make: Callable[[], Callable[[list], list[list]]],
    with_col: str | None = None,
) -> DataFrame:
    """Append columns computed from each whole text; a null text counts as empty.

    ``make`` runs once per task and returns a function from a batch of texts to
    one list per column of the DDL string ``results``. Existing columns that
    bear a name of ``results`` are replaced. With ``with_col`` the function gets
    pairs of a text and that column's value, and the column is dropped.
    """
    added = T.StructType.fromDDL(results)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names or f.name == text_col]
    passed = [f for f in kept if f.name.lower() not in names and f.name != with_col]
    fields = T.StructType([*passed, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = make()
        types = [to_arrow_type(f.dataType) for f in added]
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [t or "" for t in part.column(text_col).to_pylist()]
                if with_col:
                    texts = list(zip(texts, part.column(with_col).to_pylist(), strict=True))
                columns = compute(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in passed]
                    + [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)],
                    names=fields.names,
                )

    use_small_batches(docs.sparkSession)
    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(run, fields)


def returns_memory(task: Callable) -> Callable:
    """``task``, after which the worker gives the memory that it no longer uses back to the system.

    Spark keeps Python workers for later stages, and freed arrays stay in their
    heaps, so that each stage would otherwise start with what the largest one before it took.
    """

    def release() -> None:
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim is not None:
            trim(0)

    if inspect.isgeneratorfunction(task):

        def over_batches(batches):
            try:
                yield from task(batches)
            finally:
                release()

        return over_batches

    def over_group(part):
        try:
            return task(part)
        finally:
            release()

    return over_group


def stored(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    The written table cuts the lineage, so a lost executor costs no
    recomputation. Spark sees its real size in bytes and sends it to every task
    of a join only below the session's broadcast limit.
    """
    path = shared_work_dir(df.sparkSession, purpose)
    if _passing:
        _passing[-1].append(path)
    _write(df, path, *partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_listed(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``df`` with ``maybe_listed``, false only in rows whose ``column`` is surely not among those of ``ids``.

    A join with ``ids`` then has to move few other rows, such as long texts. Every task gets
    one bit for each of the hashes that ids can have, at most a few megabytes however many ids there are.
    """
    place = F.pmod(F.xxhash64(column), F.lit(LISTED_BITS))
    word, bit = F.floor(place / 64), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(`{column}`), 64) as int))")
    words = ids.groupBy(word.alias("listed_word")).agg(F.bit_or(bit).alias("listed_bits"))
    marked = df.withColumn("listed_word", word).join(F.broadcast(words), "listed_word", "left")
    listed = F.coalesce(F.col("listed_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.select(*df.columns, listed.alias("maybe_listed"))


def _write(df: DataFrame, path: str, *partition_by: str) -> None:
    use_small_batches(df.sparkSession)
    df.write.partitionBy(*partition_by).option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def keeps_only_result(make: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store the DataFrame that ``make`` returns and remove the tables it stored on the way."""

    @functools.wraps(make)
    def run(*args, **kwargs) -> DataFrame:
        _passing.append([])
        result = None
        try:
            result = make(*args, **kwargs)
            path = shared_work_dir(result.sparkSession, make.__name__)
            _write(result, path)
        finally:
            passed = _passing.pop()
            if result is not None:
                for folder in passed:
                    remove_own_folder(result.sparkSession, folder)
        if _passing:
            _passing[-1].append(path)
        return result.sparkSession.read.schema(result.schema).parquet(path)

    return run
