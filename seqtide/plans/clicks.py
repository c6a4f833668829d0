"""Jobs that read a user's text as clicks.

Six pieces make up a click: creative, ad, product, category, advertiser and
industry.  A separator piece stands between days.  Texts are taken apart with array
functions within their row, so a user with a very long history is still one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.functions.labels import N_AGE, N_GENDER, valid_train_label
from seqtide.functions.text import nz
from seqtide.operators.profile import length_profile
from seqtide.operators.sequences import DAY_SEPARATOR
from seqtide.plans.users import users
from seqtide.session import dataset_path
from seqtide.sources.delimited import write_csv

CLICK_PIECES = 6
CREATIVE, AD, ADVERTISER = 0, 1, 4

#: The piece of each click that a feature set leaves out.
FEATURE_SETS = {"ad": CREATIVE, "creative": AD}


def with_days(df: DataFrame) -> DataFrame:
    """Adds ``days``, each a list of pieces, and ``well_formed``: every day is made of whole clicks."""
    days = F.transform(F.split(nz("text"), f"(?<![^ ]){DAY_SEPARATOR}(?![^ ])", -1), lambda d: F.array_remove(F.split(d, " ", -1), ""))
    return df.withColumn("days", days).withColumn("well_formed", F.forall("days", lambda d: F.size(d) % CLICK_PIECES == 0))


def advertiser_audience_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Who clicks an advertiser's ads: its labelled users by age and gender, and how that compares with all of them.

    One row per advertiser: its clicks, its distinct users, their numbers per class, and
    per class the share among its users over the share among all labelled users (null
    where no user has the class).  Users with a day that isn't made of whole clicks count
    among all users, but their clicks don't count.
    """
    valid = users(spark, folder).where((F.col("split") == "train") & valid_train_label())
    classes = {"age": N_AGE, "gender": N_GENDER}
    per_class = lambda of: {c: F.array(*(F.coalesce(F.sum(F.when(F.col(c) == k + 1, of)), F.lit(0)).cast("long") for k in range(n))) for c, n in classes.items()}
    everyone = valid.agg(F.count("*").alias("n"), *(counts.alias(c) for c, counts in per_class(F.lit(1)).items())).first()

    clicked = F.flatten(F.transform("days", lambda d: F.filter(d, lambda _, i: i % CLICK_PIECES == ADVERTISER)))
    clicks = with_days(valid).where("well_formed").select("age", "gender", clicked.alias("clicked"))
    # a click counts once, and a user once for each of its advertisers
    seen = F.concat(F.transform("clicked", lambda a: F.struct(a.alias("advertiser"), F.lit(1).alias("click"), F.lit(0).alias("user"))),
                    F.transform(F.array_distinct("clicked"), lambda a: F.struct(a.alias("advertiser"), F.lit(0).alias("click"), F.lit(1).alias("user"))))
    found = clicks.select("age", "gender", F.explode(seen).alias("s")).select("age", "gender", "s.*").groupBy("advertiser").agg(
        F.sum("click").alias("n_clicks"), F.sum("user").alias("n_users"), *(counts.alias(f"{c}_counts") for c, counts in per_class(F.col("user")).items()))

    def lift(c: str) -> Column:
        shares = F.array(*(F.lit(n / everyone["n"] if n else None).cast("double") for n in everyone[c]))
        return F.zip_with(f"{c}_counts", shares, lambda own, share: own / F.col("n_users") / share).alias(f"{c}_lift")

    return found.select("advertiser", "n_clicks", "n_users", "age_counts", "gender_counts", lift("age"), lift("gender"))


def derive_feature_sets(spark: SparkSession, folder: str, out: str | None = None, report: dict | None = None) -> DataFrame:
    """Each user's text without the creatives (``ad``) and without the ads (``creative``), to compare models on either.

    Everything else stays in order.  Users with a day that isn't made of whole clicks are
    left out.  Under ``out``: ``csv`` with headed files by feature set and split, the ids
    that were left out in ``malformed``, and the profile of lengths in ``lengths``;
    ``report`` gets the last two as tables.
    """
    out = out or dataset_path(spark, folder, "derive_feature_sets")
    split = with_days(users(spark, folder))
    split.where("not well_formed").select("user_id").write.mode("overwrite").parquet(f"{out}/malformed")

    def without(piece: int) -> Column:
        kept = lambda d: F.filter(d, lambda _, i: i % CLICK_PIECES != piece)
        first = F.array().cast("array<string>")
        return F.flatten(F.transform("days", lambda d, j: F.concat(F.when(j > 0, F.array(F.lit(DAY_SEPARATOR))).otherwise(first), kept(d))))

    sets = F.array(*(F.struct(F.lit(name).alias("feature_set"), without(piece).alias("pieces")) for name, piece in FEATURE_SETS.items()))
    rows = split.where("well_formed").select("user_id", "split", "age", "gender", F.explode(sets).alias("s")).select(
        "user_id", "s.feature_set", "split", F.array_join("s.pieces", " ").alias("text"), "age", "gender",
        F.greatest(F.size("s.pieces"), F.lit(1)).alias("sequence_len"))
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{out}/rows")
    write_csv(rows, f"{out}/csv", ["feature_set", "split"])
    length_profile(rows.withColumn("of", F.concat_ws("/", "feature_set", "split")), "of").write.mode("overwrite").parquet(f"{out}/lengths")
    if report is not None:
        report.update(malformed=spark.read.parquet(f"{out}/malformed"), lengths=spark.read.parquet(f"{out}/lengths"))
    return rows
