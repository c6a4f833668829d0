"""Order-dependent numbering without a single-partition window.

Several jobs need a row's position in a total order: the first k users by id
become dev, test users are cut into chunks by rank, a blank line closes a
sentence.  ``Window.orderBy`` without ``partitionBy`` moves the whole table into
one task, and a window per document puts a hot document into one task.

``ordered_scan`` instead range-partitions on the order, pins the ranges by
writing them with their range id to the shared work folder, totals each range
(one small row per range reaches the driver), and finishes with a window per
(range, segment) plus the totals of the ranges before it, which come in by a
broadcast join with one row per range.  Work per task is bounded by the range
size, whatever the key skew, and only the order columns must be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqtide.session import fresh_path

#: Rows that a task numbers, on average, while there are partitions enough.
ROWS_PER_TASK = 100_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks a table of so many rows is dealt to, one per core at least."""
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK)


def read_in_tasks(spark: SparkSession, tasks: int) -> None:
    """Have the session read files in about ``tasks`` tasks, where they have parts enough.

    Files may hold many times their bytes, and a task that deals its rows to others keeps
    them in memory, so tasks must not grow with the table.
    """
    spark.conf.set("spark.sql.files.minPartitionNum", tasks)


def dealt(saved: DataFrame, *keys: str) -> DataFrame:
    """A saved table dealt by ``keys`` to tasks counted by rows.

    Left to itself, Spark sizes tasks by shuffled bytes, and rows that compress well pile up in them.
    """
    return saved.repartition(tasks_for(saved.sparkSession, saved.count()), *keys)


def ordered_scan(
    df: DataFrame,
    order_cols: list[str],
    *,
    segment_cols: list[str] | None = None,
    counters: dict[str, Column] | None = None,
    rank: str | None = None,
    partitions: int | None = None,
    totals: dict | None = None,
    segment_totals: bool = False,
) -> DataFrame:
    """Running numbers over a total order, optionally restarting per segment.

    * ``rank``: 0-based position of the row within its segment (or globally).
    * ``counters``: for each name, the exclusive running sum of an integer
      column within the segment (the sum over earlier rows).

    ``order_cols`` must be unique per row; ``segment_cols`` must be a leading
    prefix of ``order_cols``.  When a ``totals`` dict is given it receives the
    row count under ``"rows"`` (from the per-range totals, without another
    pass over the data), and with ``segment_totals`` the rows per segment
    under ``"segments"`` (keyed by tuples of segment values; only for a
    handful of segments, such as data splits).
    """
    segment_cols = list(segment_cols or [])
    assert order_cols[: len(segment_cols)] == segment_cols, "segments must lead the order"
    counters = dict(counters or {})
    spark = df.sparkSession
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    flags = {f"_f_{k}": v.cast("long") for k, v in counters.items()}
    keyed = df.withColumns(flags) if flags else df
    ranged = materialize(
        keyed.repartitionByRange(nparts, *order_cols).withColumn("_part", F.spark_partition_id())
    )

    seg_key = F.struct(*[F.col(c) for c in segment_cols]) if segment_cols else F.lit(0)
    # segments are contiguous within a range, so its first and last segment are
    # the smallest and largest segment keys; one row per range reaches the driver
    per_seg = ranged.groupBy("_part", seg_key.alias("_seg")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in flags]
    )
    stats_rows = (
        per_seg.groupBy("_part")
        .agg(F.min("_seg").alias("_first"), F.max_by(F.struct("_seg", "_n", *flags.keys()), "_seg").alias("_t"),
             F.sum("_n").alias("_all"))
        .select("_part", "_first", F.col("_t._seg").alias("_last"), "_t._n", *[f"_t.{c}" for c in flags], "_all")
        .collect()
    )
    if totals is not None:
        totals["rows"] = sum(int(r["_all"]) for r in stats_rows)
        if segment_totals:
            seg_rows = per_seg.groupBy("_seg").agg(F.sum("_n").alias("_n")).collect()
            totals["segments"] = {tuple(r["_seg"]) if segment_cols else (): int(r["_n"]) for r in seg_rows}
    whole = {
        r["_part"]: r["_first"] == r["_last"] for r in stats_rows
    }
    stats = {r["_part"]: r for r in stats_rows}
    # totals per range for ranges made of one segment: the tail is everything
    names = ["_n", *flags.keys()]
    carry: dict[int, dict[str, int]] = {}
    prev = None
    prev_out: dict[str, int] = {}
    for p in sorted(stats):
        r = stats[p]
        if prev is not None and stats[prev]["_last"] == r["_first"]:
            carry[p] = dict(prev_out)
        else:
            carry[p] = {k: 0 for k in names}
        tail = {k: int(r[k] or 0) for k in names}
        if whole[p]:
            prev_out = {k: carry[p][k] + tail[k] for k in names}
        else:
            prev_out = tail
        prev = p

    # one row per range: its first segment, whose rows take the totals carried in
    fields = [T.StructField("_part", T.IntegerType())]
    fields += [T.StructField(f"_s_{c}", ranged.schema[c].dataType) for c in segment_cols]
    fields += [T.StructField(f"_c{k}", T.LongType()) for k in names]
    carried = spark.createDataFrame(
        [(p, *(stats[p]["_first"] if segment_cols else ()), *(carry[p][k] for k in names)) for p in stats], T.StructType(fields))
    # a fixed number of tasks: left to itself, Spark packs the ranges into one task per core, however large they are
    rows = sum(int(r["_all"]) for r in stats_rows)
    tasks = min(nparts, tasks_for(spark, rows))
    ranged = ranged.repartition(tasks, "_part", *segment_cols).join(F.broadcast(carried), "_part", "left")
    in_first = F.struct(*[F.col(c).alias(c) for c in segment_cols]) == F.struct(
        *[F.col(f"_s_{c}").alias(c) for c in segment_cols]) if segment_cols else F.lit(True)

    def carry_in(name: str) -> Column:
        return F.when(in_first, F.coalesce(F.col(f"_c{name}"), F.lit(0))).otherwise(F.lit(0))

    w = Window.partitionBy("_part", *segment_cols).orderBy(*order_cols)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged
    cols = {}
    if rank:
        cols[rank] = (F.row_number().over(w) - 1) + carry_in("_n")
    for name, fcol in zip(counters, flags):
        running = F.sum(fcol).over(frame) - F.col(fcol)
        cols[name] = running + carry_in(fcol)
    out = out.withColumns(cols)
    return out.drop(*flags.keys(), *(f.name for f in fields))


def global_rank(df: DataFrame, order_cols: list[str], name: str = "rn", totals: dict | None = None) -> DataFrame:
    """0-based position of each row in the order of the unique ``order_cols``.

    A ``totals`` dict receives the row count under ``"rows"``.
    """
    return ordered_scan(df, order_cols, rank=name, totals=totals)


def rank_within(df: DataFrame, segment_cols: list[str], order_cols: list[str], name: str = "rn") -> DataFrame:
    """0-based position within each segment, safe for segments of any size."""
    return ordered_scan(df, segment_cols + order_cols, segment_cols=segment_cols, rank=name)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new table in the shared work folder and read it back.

    Used where one intermediate feeds several actions, so its joins and scans
    are not recomputed, and a lost executor recovers from the saved files.
    (A reliable ``checkpoint()`` of an unpersisted plan computes it twice.)
    """
    spark = df.sparkSession
    path = fresh_path(spark, "intermediate")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
