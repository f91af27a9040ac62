"""Order-dependent scans that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a sensor holding a third of the data would run in one task.
These helpers cut each key's ordered series into *chunks* (a column that is
monotone in the order, such as ``seq div width`` or a time bucket), compute
the scan locally within ``(key, chunk)`` windows, and fix up each chunk with
the totals of the chunks before it. The totals table has one row per
``(key, chunk)``, so it is small next to the data, and its window runs over
chunk counts, not rows.

Joining the totals back is keyed on ``(key, chunk)``: the big side is
already hash-partitioned and sorted on those columns by the local window,
so only the small side moves. Adaptive execution broadcasts it when its
measured size allows.

The chunk column must be monotone in the order: if row a sorts before row b
within a key, then ``chunk(a) <= chunk(b)``. A chunk of ``None`` is
for a caller that knows every key to fit one task: each helper then runs its
plain per-key window, with no totals pass and no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CHUNK = "_chunk"

# Rows of all keys together per chunk. A hot key holding a third of the data
# then puts about 350,000 rows into one window partition.
DEFAULT_ROWS_PER_CHUNK = 1 << 20

# Rows that a task aims at where wide rows are sorted more than once.
ROWS_PER_TASK = 1 << 18


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _keys_first(df: DataFrame, keys: Sequence[str], added: Sequence[str]) -> DataFrame:
    """Columns as the chunked path leaves them: keys, the other inputs, then ``added``."""
    rest = [c for c in df.columns if c not in keys and c not in added]
    return df.select(*keys, *rest, *added)


def chunk_width(low: int | None, high: int | None, rows: int,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> int:
    """Width of a numeric range that holds about ``rows_per_chunk`` rows."""
    if low is None or high is None or rows <= 0:
        return 1
    span = max(1, int(high) - int(low) + 1)
    return max(1, math.ceil(span * rows_per_chunk / rows))


def seq_chunk(seq: Column, width: int) -> Column:
    """Chunk of a sequence number: ``seq div width``; monotone in ``seq``."""
    return F.floor(seq / F.lit(int(width))).cast("long")


def time_chunk(ts: Column, seconds: int) -> Column:
    """Chunk of an instant: whole buckets of ``seconds``; monotone in time."""
    return F.floor(F.unix_seconds(ts) / F.lit(int(seconds))).cast("long")


def spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` into ``tasks``, or one for each core if that is more, unless one task is enough.

    With the session's own number of shuffle partitions, which Spark also
    merges while they are small, each task would hold more rows the longer the
    input is.
    """
    if not tasks or tasks < 2:
        return df
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                chunk: Column | None, out: str = "rn", total: str | None = None,
                tasks: int | None = None) -> DataFrame:
    """Add ``out``: 1-based row number within ``keys`` in ``order``.

    The order must be total within a key. With ``total`` set, also adds the
    key's row count. ``tasks`` is as for ``spread``.
    """
    keys = list(keys)
    if chunk is None:
        numbered = df.withColumn(out, F.row_number().over(
            Window.partitionBy(*keys).orderBy(*_cols(order))).cast("long"))
        if total:
            numbered = numbered.withColumn(
                total, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        return _keys_first(numbered, keys, [total, out] if total else [out])
    part = keys + [CHUNK]
    local = Window.partitionBy(*part).orderBy(*_cols(order))
    cut = df.withColumn(CHUNK, chunk)
    staged = spread(cut, tasks, *part).withColumn("_local_rn", F.row_number().over(local))
    totals = cut.groupBy(*part).agg(F.count(F.lit(1)).alias("_chunk_rows"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.coalesce(F.sum("_chunk_rows").over(before), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("_chunk_rows").over(Window.partitionBy(*keys)))
    offsets = offsets.drop("_chunk_rows")
    return (
        staged.join(offsets, part)
        .withColumn(out, (F.col("_local_rn") + F.col("_before")).cast("long"))
        .drop("_local_rn", "_before", CHUNK)
    )


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   chunk: Column | None, sums: dict[str, Column] | None = None,
                   counts: dict[str, Column] | None = None,
                   maxima: dict[str, Column] | None = None,
                   include_current: bool = False) -> DataFrame:
    """Add running sums, counts and maxima over the rows before each row.

    ``sums``, ``counts`` and ``maxima`` map output names to the column
    aggregated. With ``include_current`` the row itself is included. A sum
    or maximum over no rows is null; a count over no rows is 0.
    """
    sums, counts, maxima = sums or {}, counts or {}, maxima or {}
    keys = list(keys)
    end = 0 if include_current else -1
    if chunk is None:
        whole = (Window.partitionBy(*keys).orderBy(*_cols(order))
                 .rowsBetween(Window.unboundedPreceding, end))
        out = df
        for name, col in sums.items():
            out = out.withColumn(name, F.sum(col).over(whole))
        for name, col in counts.items():
            out = out.withColumn(name, F.count(col).over(whole).cast("long"))
        for name, col in maxima.items():
            out = out.withColumn(name, F.max(col).over(whole))
        return _keys_first(out, keys, [*sums, *counts, *maxima])
    part = keys + [CHUNK]
    local = (Window.partitionBy(*part).orderBy(*_cols(order))
             .rowsBetween(Window.unboundedPreceding, end))
    staged = df.withColumn(CHUNK, chunk)
    for name, col in sums.items():
        staged = staged.withColumn(f"_l_{name}", F.sum(col).over(local))
    for name, col in counts.items():
        staged = staged.withColumn(f"_l_{name}", F.count(col).over(local))
    for name, col in maxima.items():
        staged = staged.withColumn(f"_l_{name}", F.max(col).over(local))

    aggs = ([F.sum(c).alias(f"_t_{n}") for n, c in sums.items()]
            + [F.count(c).alias(f"_t_{n}") for n, c in counts.items()]
            + [F.max(c).alias(f"_t_{n}") for n, c in maxima.items()])
    totals = df.withColumn(CHUNK, chunk).groupBy(*part).agg(*aggs)
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        *[F.sum(f"_t_{n}").over(before).alias(f"_b_{n}") for n in sums],
        *[F.sum(f"_t_{n}").over(before).alias(f"_b_{n}") for n in counts],
        *[F.max(f"_t_{n}").over(before).alias(f"_b_{n}") for n in maxima],
    )
    out = staged.join(offsets, part)
    for name in sums:
        local_v, before_v = F.col(f"_l_{name}"), F.col(f"_b_{name}")
        out = out.withColumn(name, F.when(local_v.isNull(), before_v)
                             .when(before_v.isNull(), local_v)
                             .otherwise(local_v + before_v))
    for name in counts:
        out = out.withColumn(name, (F.coalesce(F.col(f"_l_{name}"), F.lit(0))
                                    + F.coalesce(F.col(f"_b_{name}"), F.lit(0))).cast("long"))
    for name in maxima:
        out = out.withColumn(name, F.greatest(F.col(f"_l_{name}"), F.col(f"_b_{name}")))
    helpers = [f"_{p}_{n}" for p in "lb" for n in (*sums, *counts, *maxima)]
    return out.drop(*helpers, CHUNK)


def carry_last(df: DataFrame, keys: Sequence[str], order_col: str, chunk: Column | None,
               value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows strictly before, by ``order_col``.

    This is a backward as-of lookup within each key. ``order_col`` must be
    unique within a key.
    """
    keys = list(keys)
    if chunk is None:
        whole = (Window.partitionBy(*keys).orderBy(order_col)
                 .rowsBetween(Window.unboundedPreceding, -1))
        return _keys_first(df.withColumn(out, F.last(value, ignorenulls=True).over(whole)),
                           keys, [out])
    part = keys + [CHUNK]
    local = (Window.partitionBy(*part).orderBy(order_col)
             .rowsBetween(Window.unboundedPreceding, -1))
    staged = (df.withColumn(CHUNK, chunk)
              .withColumn("_l_last", F.last(value, ignorenulls=True).over(local)))
    latest = F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(order_col).alias("o"),
                                                             F.col(value).alias("v"))))
    totals = df.withColumn(CHUNK, chunk).groupBy(*part).agg(latest.getField("v").alias("_t_last"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.last("_t_last", ignorenulls=True).over(before).alias("_b_last"))
    return (
        staged.join(offsets, part)
        .withColumn(out, F.coalesce(F.col("_l_last"), F.col("_b_last")))
        .drop("_l_last", "_b_last", CHUNK)
    )


def next_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              chunk: Column | None, n: int, item: Column, out: str = "following") -> DataFrame:
    """Add ``out``: an array of ``item`` for the next ``n`` rows of the key, in order.

    The array is shorter near the end of a key's series. Rows whose next rows
    fall inside their own chunk are finished by the local window. The last
    ``n`` rows of each chunk are finished over a small *boundary* set, which
    holds the first and last ``n`` rows of every chunk: it contains the next
    ``n`` rows of every chunk tail, since a short chunk is wholly inside it.
    """
    keys = list(keys)
    order_cols = _cols(order)

    def following(window) -> Column:
        arr = F.array(*[F.lead("_item", k).over(window) for k in range(1, n + 1)])
        return F.filter(arr, lambda x: x.isNotNull())

    if chunk is None:
        whole = Window.partitionBy(*keys).orderBy(*order_cols)
        return (df.withColumn("_item", item).withColumn(out, following(whole)).drop("_item"))
    part = keys + [CHUNK]
    local = Window.partitionBy(*part).orderBy(*order_cols)
    # What doesn't build on another window's column is found in one pass over the sorted rows.
    staged = df.withColumn(CHUNK, chunk).withColumn("_item", item)
    nth = F.lead(F.lit(1), n).over(local)
    is_tail = F.col("_nth").isNull()
    is_head = F.col("_pos") <= F.lit(n)
    inner = staged.withColumns({"_nth": nth, out: following(local)}).filter(~is_tail)
    whole = Window.partitionBy(*keys).orderBy(*order_cols)
    edges = (staged.withColumns({"_nth": nth, "_pos": F.row_number().over(local)})
             .filter(is_tail | is_head)
             .withColumn(out, following(whole))
             .filter(is_tail).drop("_pos"))
    return inner.unionByName(edges).drop(CHUNK, "_item", "_nth")
