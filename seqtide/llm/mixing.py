"""Interleaving of sources so that every prefix follows their target weights.

Time is cut into slots of one block.  A source with ``q`` of the ``m`` slots of a
cycle must place its ``k``-th block in the window from ``floor((k - 1) m / q)`` to
``ceil(k m / q)``; of the blocks released by a slot, the one with the earliest
deadline takes it.  So no source is ever a whole block ahead of its ``q / m`` or
behind it.  A cycle is as long as the weights need to be whole numbers of slots, so
nothing is rounded and the distance stays below one block in a mixture of any length.
Cycles with the same contents share a schedule, which is worked out once; a source
that runs out leaves the others in their proportions, and no row is dropped or
repeated.  Everything is DataFrame and SQL work.
"""

from __future__ import annotations

from fractions import Fraction
from math import gcd, lcm

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtide.llm.workspace import Workspace

#: Sum of the whole-number weights that sources get by their size, about; more if there are many sources.
CYCLE = 1000

#: Largest sum of given weights as whole numbers.
LONGEST_CYCLE = 20_000

#: Rows that are ranked together within a source.
RANKED_ROWS = 2000

#: The slots of a cycle: each takes the released block with the earliest deadline.
EARLIEST_DEADLINE = """
aggregate(sequence(0, m - 1),
  named_struct('done', transform(q, x -> 0), 'slots', cast(array() as array<struct<source: int, nth: int>>)),
  (s, t) -> transform(array(array_min(filter(
      transform(q, (x, i) -> named_struct('deadline', ceil((s.done[i] + 1) * m / x), 'source', i, 'nth', s.done[i] + 1,
                                          'released', s.done[i] < x and floor(s.done[i] * m / x) <= t)),
      b -> b.released))),
    b -> named_struct('done', transform(s.done, (d, i) -> d + if(i = b.source, 1, 0)),
                      'slots', concat(s.slots, array(named_struct('source', b.source, 'nth', b.nth)))))[0],
  s -> s.slots)"""


def whole_weights(weights: dict[str, float]) -> dict[str, int]:
    """The smallest whole numbers in exactly the proportions of ``weights``, read as the decimals that they print as."""
    if not weights or not all(0 < w < float("inf") for w in weights.values()):
        raise ValueError("weights must be positive numbers")
    exact = {k: Fraction(str(w)) for k, w in weights.items()}
    unit = Fraction(gcd(*(w.numerator for w in exact.values())), lcm(*(w.denominator for w in exact.values())))
    whole = {k: int(w / unit) for k, w in exact.items()}
    if sum(whole.values()) > LONGEST_CYCLE:
        raise ValueError(f"weights need a cycle of {sum(whole.values())} blocks; round them so that {LONGEST_CYCLE} are enough")
    return whole


def _shares(weights: dict[str, int] | None) -> Column:
    """A source's slots in a full cycle, from the list of ``all`` sources with their rows."""
    if weights is None:
        return F.expr(f"""transform(all, s -> cast(greatest(1, round(
            greatest({CYCLE}, 4 * size(all)) * sqrt(s.rows) / aggregate(all, 0D, (a, x) -> a + sqrt(x.rows)))) as int))""")
    listed = F.create_map(*(F.lit(x) for k, w in weights.items() for x in (f"={k}", w)))
    return F.transform("all", lambda s: F.coalesce(F.try_element_at(listed, s["source"]), F.lit(min(weights.values()))))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 1, source: str = "source", order: str = "doc_id") -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), ``slot``, ``place`` in its block, ``due_from`` and ``due_by``.

    Sorting by ``slot`` and ``place`` gives the mixture.  ``weights`` are positive
    and by source, such as 7, 2 and 4, or 0.25 and 0.75; sources that it lacks weigh
    like its smallest.  Weights without a common measure, such as a third written as a
    long decimal, are refused.  Without it a source's weight is a whole number near the
    square root of its rows, to scale, which lifts small sources.  Rows of a source come
    in an order drawn from ``order``; a null source is a source of its own.
    """
    whole = None if weights is None else whole_weights(weights)
    ws = Workspace(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source"),
                       F.xxhash64(F.lit("mix"), order).alias("draw"), F.col(order).alias("key"))
    # rank within a source: by bucket first, so that no source is ranked in one task
    total = docs.count()
    bucket = F.pmod("draw", F.lit(max(1, total // RANKED_ROWS))).cast("int")
    rows = rows.withColumn("bucket", bucket)
    counts = ws.save(rows.groupBy("source", "bucket").agg(F.count("*").alias("rows"))
                     .withColumn("before", F.sum("rows").over(Window.partitionBy("source").orderBy("bucket")) - F.col("rows")))
    sources = counts.groupBy("source").agg(F.sum("rows").alias("rows"))

    # what every source gives to a full cycle, and the cycles in which it gives less
    table = ws.save(sources.agg(F.sort_array(F.collect_list(F.struct("source", "rows"))).alias("all")).withColumn("shares", _shares(whole)).select(F.expr(f"""
        transform(all, (s, i) -> named_struct('source', s.source, 'id', i,
            'blocks', cast(ceil(s.rows / {block_rows}) as bigint),
            'share', shares[i]))""").alias("all")))
    starts = table.select("all", F.expr("""
        array_sort(array_distinct(concat(array(0L), flatten(transform(all, s -> array(s.blocks div s.share, (s.blocks + s.share - 1) div s.share))))))""").alias("starts"))
    cycles = (starts.select("all", "starts", F.posexplode("starts").alias("pattern", "first"))
              .select("pattern", "first", F.expr("try_element_at(starts, pattern + 2) - first").alias("cycles"),
                      F.expr("filter(transform(all, s -> named_struct('id', s.id, 'n', cast(greatest(0, least(s.share, s.blocks - first * s.share)) as int))), x -> x.n > 0)").alias("given"))
              .where("size(given) > 0")
              .select("*", F.expr("transform(given, x -> x.n)").alias("q"), F.expr("aggregate(given, 0, (a, x) -> a + x.n)").alias("m")))
    slots = ws.save(cycles.repartition("pattern").select("pattern", "first", "m", "q", "given", F.posexplode(F.expr(EARLIEST_DEADLINE)).alias("at", "block"),
                                                         (F.col("cycles") * F.col("m")).alias("length"))
                    .select("pattern", "first", "m", "length", "at", F.expr("given[block.source].id").alias("id"), "block.nth", F.expr("q[block.source]").alias("n")))
    begin = (slots.groupBy("pattern").agg(F.first("length").alias("length"))
             .withColumn("begin", F.coalesce(F.sum("length").over(Window.orderBy("pattern").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("length"))
    schedule = ws.save(slots.join(begin, "pattern").drop("length"))

    by_source = starts.select(F.explode("all").alias("s"), "starts").select("s.source", "s.id", "s.share", "starts")
    places = ws.save(counts.join(by_source, "source").drop("rows"))
    ranked = (rows.withColumn("rank", F.row_number().over(Window.partitionBy("source", "bucket").orderBy("draw", "key")) - 1)
              .join(places, ["source", "bucket"]).withColumn("rank", F.col("rank") + F.col("before")))
    block = (F.col("rank") / block_rows).cast("long")
    placed = (ranked.withColumn("place", (F.col("rank") % block_rows).cast("int")).withColumn("cycle", F.floor(block / F.col("share")))
              .withColumn("nth", (block % F.col("share") + 1).cast("int"))
              .withColumn("pattern", F.expr("size(filter(starts, x -> x <= cycle)) - 1")).select("row", "id", "place", "cycle", "nth", "pattern"))
    base = F.col("begin") + (F.col("cycle") - F.col("first")) * F.col("m")
    return placed.join(schedule, ["id", "pattern", "nth"]).select(
        "row", (base + F.col("at")).alias("slot"), "place",
        (base + F.floor((F.col("nth") - 1) * F.col("m") / F.col("n"))).alias("due_from"), (base + F.ceil(F.col("nth") * F.col("m") / F.col("n"))).alias("due_by"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture that weighs sources by the square root of their size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    return mixed(docs).select("row.*", "slot", "due_from", "due_by")
