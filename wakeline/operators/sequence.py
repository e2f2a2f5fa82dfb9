"""Per-vessel ordered runs that stay balanced when one vessel is huge.

Clusters and segments are both "running counts of break flags" over a
vessel's reports in time order: a flag compares a report with the one just
before it, and the run id of a report is the sum of flags over the vessel's
reports up to its time (tied times share an id).

The plain way to write this is a window partitioned by vessel. That puts every
report of a vessel into one task, and the archive has ids (a placeholder
shared by many transponders) that hold a large share of all rows. So a vessel
with more rows than one task should hold is split into time chunks:

1. ``Chunking.plan`` counts rows per vessel (a partial aggregation over the
   id and time columns only) and stores those above ``rows_per_chunk`` as a
   table, however many they are. The sum of the counts also tells into how many
   parts the rows are dealt, so that no task sorts more as the table grows. Each listed vessel gets a chunk
   width in seconds so that a chunk holds about ``rows_per_chunk`` rows, on
   average over its span and also in its densest hour (a second small
   aggregate over the listed vessels only); all other vessels form a single
   chunk. Chunks are whole seconds, so tied
   times always share a chunk. When no vessel is that heavy, the plan is a
   plain window per vessel with nothing added.
2. ``ordered_runs`` computes previous positions, flags and chunk-local running
   sums with a window partitioned by (vessel, chunk).
3. For split vessels only, a small table with one row per chunk carries the
   chunk's first and last position and its flag total. A window over that
   table (one row per chunk) links each chunk to the one before it and adds up
   the totals, and a join on (vessel, chunk) corrects the first report of each
   chunk and offsets the ids. The window output keeps its (vessel, chunk)
   partitioning through that join, so the big data is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.operators.spread import parts_for
from wakeline.sources.stage import materialize

ORDER_COLUMNS = ("BaseDateTime", "LON", "LAT")
WIDTH = "_chunk_width"
CHUNK = "_chunk"


def epoch_seconds(col: str | Column = "BaseDateTime") -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zoneless timestamp.

    Built from the date and clock fields, so the session time zone (and its
    daylight-saving gaps) never enters: the result always grows with time.
    """
    c = F.col(col) if isinstance(col, str) else col
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return days * F.lit(86400) + F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60) + F.second(c)


@dataclass
class Chunking:
    """Which vessels are split into time chunks, and how wide the chunks are.

    ``parts`` is the number of parts into which the reports are dealt; None leaves it to Spark.
    """

    keys: list[str]
    hot: DataFrame | None
    parts: int | None = None

    @classmethod
    def plan(cls, points: DataFrame, keys: Sequence[str] = ("MMSI",), rows_per_chunk: int = 1_000_000) -> "Chunking":
        """Every vessel with more than ``rows_per_chunk`` reports, and its chunk width.

        Only rows with a time take part. The list is a stored table, so it may
        be of any length; Spark broadcasts it where it is small enough.
        """
        keys = list(keys)
        spark = points.sparkSession
        secs = epoch_seconds()
        timed = points.where(F.col("BaseDateTime").isNotNull())
        counts = materialize(spark, timed.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"), F.min(secs).alias("_t0"), F.max(secs).alias("_t1"),
        ), "vessel-counts")
        rows, most = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.coalesce(F.max("_n"), F.lit(0))).first()
        parts = parts_for(points, rows)
        if most <= rows_per_chunk:
            return cls(keys=keys, hot=None, parts=parts)
        heavy = materialize(spark, counts.where(F.col("_n") > F.lit(rows_per_chunk)), "heavy-vessels")
        # Chunk widths assume rows spread evenly in time; to hold up against
        # bursts, each listed vessel's densest hour also bounds its width.
        peaks = (
            timed.join(heavy.select(*keys), keys, "left_semi")
            .groupBy(*keys, F.floor(secs / 3600).alias("_hour"))
            .agg(F.count(F.lit(1)).alias("_c"))
            .groupBy(*keys)
            .agg(F.max("_c").alias("_peak"))
        )
        even = F.ceil((F.col("_t1") - F.col("_t0") + 1) * F.lit(float(rows_per_chunk)) / F.col("_n"))
        burst = F.floor(F.lit(3600.0 * rows_per_chunk) / F.col("_peak"))
        width = F.greatest(F.lit(1), F.least(even, burst)).cast("long").alias(WIDTH)
        return cls(keys=keys, hot=materialize(spark, heavy.join(peaks, keys).select(*keys, width), "chunk-widths"), parts=parts)

    @classmethod
    def none(cls, keys: Sequence[str] = ("MMSI",)) -> "Chunking":
        """No vessel is split: every vessel is a single window partition."""
        return cls(keys=list(keys), hot=None)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the chunk width (NULL for unsplit vessels) and chunk number.

        Rows derived from an earlier chunked step (centroids of clusters)
        already carry the width; it is reused rather than joined again, so
        filters on it reach back to the first step.
        """
        if WIDTH in df.columns:
            out = df
        elif self.hot is None:
            out = df.withColumn(WIDTH, F.lit(None).cast("long"))
        else:
            out = df.join(self.hot, self.keys, "left")
        chunk = F.when(F.col(WIDTH).isNull(), F.lit(0).cast("long")).otherwise(
            F.floor(epoch_seconds() / F.col(WIDTH)).cast("long")
        )
        return self.deal(out.withColumn(CHUNK, chunk), [*self.keys, WIDTH, CHUNK])

    def deal(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Put the rows that a window needs together into parts of bounded size."""
        return df if self.parts is None else df.repartition(self.parts, *by)


FlagRule = Callable[..., Column]


def _up_to_row(keys: Sequence[str], by_time: bool) -> WindowSpec:
    """Rows up to the current one: with ``by_time`` all of its second, else in the full order."""
    w = Window.partitionBy(*keys)
    if by_time:
        return w.orderBy("BaseDateTime").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return w.orderBy(*ORDER_COLUMNS).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def ordered_runs(
    points: DataFrame,
    chunking: Chunking,
    flag_rule: FlagRule,
    first_flag: int,
    id_col: str,
    keep_prev: bool = True,
    values: Sequence[str] = ("LON", "LAT"),
    by_time: bool = True,
) -> DataFrame:
    """Add a running id (and the previous row's values) to time-ordered rows.

    ``points`` needs the key columns, ``BaseDateTime`` (not NULL), ``LON`` and
    ``LAT``. Rows are ordered per key by time, then LON, then LAT, NULLs
    first. ``flag_rule(*previous values, *current values)`` gives the 0/1
    flag of a row that has a previous row, over the columns in ``values``
    (by default the position, so the rule is ``(prev_lon, prev_lat, lon,
    lat)``); a key's first row gets ``first_flag``. The id is the sum of
    flags over the key's rows with a time up to the row's own, or, without
    ``by_time``, over the rows up to its own in the full order. With
    ``keep_prev`` the previous values come out as ``prev_<name>`` columns
    (``prev_lon``, ``prev_lat`` for the position).
    """
    keys = chunking.keys
    values = list(values)
    if chunking.hot is None:
        return _plain_runs(chunking.deal(points, keys), keys, flag_rule, first_flag, id_col, keep_prev, values, by_time)
    df = chunking.apply(points)
    part = [*keys, WIDTH, CHUNK]
    w = Window.partitionBy(*part).orderBy(*ORDER_COLUMNS)
    w_time = _up_to_row(part, by_time)
    lagged = [f"_p{i}" for i in range(len(values))]
    for name, v in zip(lagged, values):
        df = df.withColumn(name, F.lag(v).over(w))
    df = (
        df.withColumn("_head", F.lag("BaseDateTime").over(w).isNull())
        .withColumn("_tail", F.lead("BaseDateTime").over(w).isNull())
    )
    inner = F.when(F.col("_head"), F.lit(0)).otherwise(
        flag_rule(*[F.col(c) for c in lagged], *[F.col(v) for v in values]))
    df = df.withColumn("_flag", inner.cast("long")).withColumn("_run", F.sum("_flag").over(w_time))

    split = df.where(F.col(WIDTH).isNotNull())
    fields = [f"v{i}" for i in range(len(values))]
    pos = F.struct(*[F.col(v).alias(f) for v, f in zip(values, fields)])
    summary = split.groupBy(*part).agg(
        F.max(F.when(F.col("_head"), pos)).alias("_first_pos"),
        F.max(F.when(F.col("_tail"), pos)).alias("_last_pos"),
        F.sum("_flag").alias("_inner"),
    )
    wk = Window.partitionBy(*keys).orderBy(CHUNK)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prev_pos", F.lag("_last_pos").over(wk))
    head_flag = F.when(F.col("_prev_pos").isNull(), F.lit(first_flag)).otherwise(
        flag_rule(*[F.col(f"_prev_pos.{f}") for f in fields], *[F.col(f"_first_pos.{f}") for f in fields])
    ).cast("long")
    summary = summary.withColumn("_head_flag", head_flag)
    summary = summary.withColumn(
        "_base",
        F.coalesce(F.sum(F.col("_head_flag") + F.col("_inner")).over(before), F.lit(0).cast("long"))
        + F.col("_head_flag"),
    ).select(*part, "_base", "_prev_pos")

    out = df.join(summary, part, "left")
    out = out.withColumn(id_col, F.coalesce(F.col("_base"), F.lit(first_flag).cast("long")) + F.col("_run"))
    if keep_prev:
        for name, v, f in zip(lagged, values, fields):
            prev = F.when(F.col("_head"), F.col(f"_prev_pos.{f}")).otherwise(F.col(name))
            out = out.withColumn(f"prev_{v.lower()}", prev)
    return out.drop(*lagged, "_head", "_tail", "_flag", "_run", "_base", "_prev_pos")


def _plain_runs(points: DataFrame, keys: list[str], flag_rule: FlagRule, first_flag: int, id_col: str,
                keep_prev: bool, values: list[str], by_time: bool) -> DataFrame:
    """The single-window form, used when no vessel needs splitting."""
    w = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    w_time = _up_to_row(keys, by_time)
    prev_names = [f"prev_{v.lower()}" for v in values]
    df = points
    for name, v in zip(prev_names, values):
        df = df.withColumn(name, F.lag(v).over(w))
    first = F.lag("BaseDateTime").over(w).isNull()
    flag = F.when(first, F.lit(first_flag)).otherwise(
        flag_rule(*[F.col(n) for n in prev_names], *[F.col(v) for v in values]))
    out = df.withColumn("_flag", flag.cast("long")).withColumn(id_col, F.sum("_flag").over(w_time)).drop("_flag")
    return out if keep_prev else out.drop(*prev_names)


def previous_positions(points: DataFrame, chunking: Chunking) -> DataFrame:
    """Add the previous report's ``prev_lon``, ``prev_lat`` (NULL for the first)."""
    out = ordered_runs(points, chunking, lambda pl, pt, lo, la: F.lit(0), 0, "_ignored")
    return out.drop("_ignored")
