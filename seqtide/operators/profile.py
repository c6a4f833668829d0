"""Profiles of sequence lengths and label distributions.

Exact quantiles come from a length histogram: lengths are small integers, so
``groupBy(group, length).count()`` is tiny after map-side combining, and the
interpolated quantiles are read off its running counts.  No group's values are
ever gathered into one buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Linear-interpolated quantiles at position p*(n-1), per group."""
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(group))
    )
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo = F.floor(pos)
        frac = pos - lo
        # value at 0-based index i: the smallest value whose running count exceeds i
        v_lo = F.min(F.when(F.col("_cum") > lo, F.col(value)))
        v_hi = F.min(F.when(F.col("_cum") > F.least(lo + 1, F.col("_n") - 1), F.col(value)))
        aggs.append((v_lo + F.max(frac) * (v_hi - v_lo)).cast("double").alias(name))
    return hist.groupBy(group).agg(*aggs)


def length_profile(df: DataFrame, group: str = "split", value: str = "sequence_len") -> DataFrame:
    """count, mean, sample std, min, quartiles and max of ``value`` per group."""
    base = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).cast("double").alias("mean"),
        F.stddev_samp(value).cast("double").alias("std"),
        F.min(value).cast("int").alias("min"),
        F.max(value).cast("int").alias("max"),
    )
    base = base.withColumn("std", F.when(F.col("n") > 1, F.col("std")))
    q = histogram_quantiles(df, group, value, {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return base.join(q, group).select(group, "n", "mean", "std", "min", "q25", "median", "q75", "max")


def length_histogram(df: DataFrame, group: str, value: str, cap: int = 512, width: int = 16) -> DataFrame:
    kept = df.where(F.col(value) <= cap).withColumn(
        "bin_start", (F.floor(F.col(value) / width) * width).cast("int")
    )
    counts = kept.groupBy(group, "bin_start").agg(F.count(F.lit(1)).alias("n"))
    totals = kept.groupBy(group).agg(F.count(F.lit(1)).alias("_tot"))
    return counts.join(F.broadcast(totals), group).select(
        group, "bin_start", "n", (F.col("n") / F.col("_tot")).alias("share")
    )


def class_distribution(df: DataFrame, targets: dict[str, object], scale: float = 100000.0) -> DataFrame:
    """Rows per class for each target, with shares, scaled and inverse weights.

    ``targets`` maps a target name to the column expression of its class.
    """
    longs = None
    for name, expr in targets.items():
        part = df.select(F.lit(name).alias("target"), expr.cast("int").alias("class"))
        longs = part if longs is None else longs.unionByName(part)
    counts = longs.groupBy("target", "class").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("target")
    rank_w = Window.partitionBy("target").orderBy(F.desc("n"), F.asc("class"))
    return counts.select(
        "target", "class", "n",
        (F.col("n") / F.sum("n").over(w)).alias("share"),
        (F.col("n") / F.lit(scale)).alias("weight"),
        (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n"))).alias("inverse"),
        F.row_number().over(rank_w).cast("int").alias("rank"),
    )
