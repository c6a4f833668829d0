"""Jobs over stored model outputs (``class_scores``) and the training log.

Scores are arrays per (user, model, task); every per-row computation is a JVM
higher-order function over the array, and reports are partial-then-final
aggregates.  Only small results (one row per model, 200 candidate counts in
the weight search) reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtide.functions.labels import N_AGE, N_GENDER, composite_age, composite_gender, valid_train_label
from seqtide.functions.scores import array_sum, first_argmax, has_nan, log_softmax, positive_flags, softmax
from seqtide.plans.ordering import global_rank, materialize
from seqtide.plans.users import dev_train_users
from seqtide.session import dataset_path
from seqtide.sources.delimited import write_csv
from seqtide.sources.tables import distinct_records, read_distinct, read_table

# Class weights of the focal loss: ages 1..10, then genders 1..2.
FOCAL_ALPHA = {
    "age": [0.35195, 1.49271, 2.02909, 1.50578, 1.30667, 1.01720, 0.66711, 0.31967, 0.19474, 0.11508],
    "gender": [2.0, 1.0],
}


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """class_scores with exact repeats dropped."""
    return read_distinct(spark, folder, "class_scores")


def clean_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows without NaN scores."""
    return scores(spark, folder).where(~has_nan("scores"))


def labelled_users(spark: SparkSession, folder: str) -> DataFrame:
    u = read_distinct(spark, folder, "user_seqs")
    return u.where((F.col("split") == "train") & valid_train_label()).select(
        "user_id", (F.col("age") - 1).alias("a"), (F.col("gender") - 1).alias("g"))


def _label_of_task() -> Column:
    return F.when(F.col("task") == "age", F.col("a")).when(F.col("task") == "gender", F.col("g"))


# ---------------------------------------------------------------- decisions

def class_decision(spark: SparkSession, folder: str) -> DataFrame:
    s = scores(spark, folder)
    flags = F.when((F.col("kind") == "logit") & ~has_nan("scores"), positive_flags("scores"))
    return s.select("user_id", "model", "task", first_argmax("scores").alias("predicted"), flags.alias("flags"))


def composite_label_decode(spark: SparkSession, folder: str) -> DataFrame:
    s = scores(spark, folder).where(F.col("task") == "all")
    c = first_argmax("scores") - 1
    return s.select("user_id", "model", c.alias("c"), composite_age(c).alias("predicted_age"),
                    composite_gender(c).alias("predicted_gender"))


def score_softmax(spark: SparkSession, folder: str, temperature: float = 1.0) -> DataFrame:
    s = scores(spark, folder).where(F.col("kind") == "logit")
    return s.select("user_id", "model", "task", softmax("scores", temperature).alias("probs"),
                    log_softmax("scores", temperature).alias("log_probs"))


def decisions(s: DataFrame) -> DataFrame:
    """Per (user_id, model): predicted_age, predicted_gender and top_prob of the age decision."""
    k = first_argmax("scores")
    top = F.when(F.col("kind") == "logit", F.array_max(softmax("scores"))).otherwise(F.array_max("scores"))
    per_row = s.select(
        "user_id", "model",
        F.when(F.col("task") == "age", k).when(F.col("task") == "all", composite_age(k - 1)).alias("_age"),
        F.when(F.col("task") == "gender", k).when(F.col("task") == "all", composite_gender(k - 1)).alias("_gender"),
        F.when(F.col("task").isin("age", "all") & k.isNotNull(), top).alias("_top"),
    )
    return per_row.groupBy("user_id", "model").agg(
        F.max("_age").cast("int").alias("predicted_age"),
        F.max("_gender").cast("int").alias("predicted_gender"),
        F.max("_top").cast("double").alias("top_prob"),
    )


def decide_user_classes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Age and gender decisions per user and model; one headed submission file per model."""
    out = out or dataset_path(spark, folder, "decide_user_classes")
    d = decisions(scores(spark, folder))
    d.write.mode("overwrite").partitionBy("model").parquet(f"{out}/decisions")
    back = spark.read.parquet(f"{out}/decisions")
    write_csv(back.select("user_id", "predicted_age", "predicted_gender", "model"), f"{out}/submissions", ["model"])
    return back.select("user_id", "model", "predicted_age", "predicted_gender", "top_prob")


def dev_accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    dev = dev_train_users(spark, folder).where(F.col("role") == "dev").select("user_id", "age", "gender")
    d = decisions(scores(spark, folder)).join(dev, "user_id")
    rep = d.groupBy("model").agg(
        F.count("predicted_age").alias("n_age"),
        F.avg(F.when(F.col("predicted_age").isNotNull(), (F.col("predicted_age") == F.col("age")).cast("double"))).alias("age_acc"),
        F.count("predicted_gender").alias("n_gender"),
        F.avg(F.when(F.col("predicted_gender").isNotNull(), (F.col("predicted_gender") == F.col("gender")).cast("double"))).alias("gender_acc"),
    )
    models = scores(spark, folder).select("model").distinct()
    rep = models.join(rep, "model", "left").select(
        "model", F.coalesce("n_age", F.lit(0)).cast("long").alias("n_age"), "age_acc",
        F.coalesce("n_gender", F.lit(0)).cast("long").alias("n_gender"), "gender_acc")
    return rep.withColumn("acc_sum", F.col("age_acc") + F.col("gender_acc"))


def submit_best_model(spark: SparkSession, folder: str, out: str | None = None, report: dict | None = None) -> DataFrame:
    """Decisions for the test users by the model that does best on dev users, written as one headed CSV file.

    A model's accuracies count the dev users for whom it has a decision; the largest sum of
    both wins, the first name among equals, and a model without one of them can't win.
    ``report`` gets ``accuracy`` (per model) and ``undecided``, the test users without a
    row, as tables, with ``n_undecided``.  Other models never stand in for them.
    """
    out = out or dataset_path(spark, folder, "submit_best_model")
    stacked = read_table(spark, folder, "class_scores").unionByName(read_table(spark, folder, "dev_scores"))
    decided = materialize(decisions(distinct_records(stacked, "class_scores")))
    dev = dev_train_users(spark, folder).where(F.col("role") == "dev").select("user_id", "age", "gender")
    right = lambda c: F.avg((F.col(f"predicted_{c}") == F.col(c)).cast("double")).alias(f"{c}_acc")
    accuracy = decided.join(dev, "user_id").groupBy("model").agg(right("age"), right("gender")).withColumn("acc_sum", F.col("age_acc") + F.col("gender_acc"))
    best = accuracy.where("acc_sum is not null").orderBy(F.desc("acc_sum"), "model").first()
    if best is None:
        raise ValueError("no model has both an age and a gender accuracy on dev users")
    test = read_distinct(spark, folder, "user_seqs").where(F.col("split") == "test").select("user_id").distinct()
    chosen = decided.where((F.col("model") == best["model"]) & F.col("predicted_age").isNotNull() & F.col("predicted_gender").isNotNull())
    rows = materialize(chosen.join(test, "user_id", "left_semi").select("user_id", "model", "predicted_age", "predicted_gender"))
    write_csv(rows.drop("model").coalesce(1), out)
    if report is not None:
        undecided = test.join(rows, "user_id", "left_anti")
        report.update(accuracy=accuracy, undecided=undecided, n_undecided=undecided.count())
    return rows


def ensemble_submission(spark: SparkSession, folder: str, out: str | None = None, report: dict | None = None) -> DataFrame:
    """One decision per test user from all models together, written as one headed CSV file.

    Every score row becomes a distribution; a composite one gives an age and a gender
    distribution.  A user's distributions are averaged over the models that have one, so
    a model without the user changes nothing.  Score rows with a null or non-finite score
    take no part.  ``report`` gets the test users without a decision as ``undecided``, a
    table, with ``n_undecided``.
    """
    out = out or dataset_path(spark, folder, "ensemble_submission")
    test = read_distinct(spark, folder, "user_seqs").where(F.col("split") == "test").select("user_id").distinct()
    total = array_sum(F.col("scores"))
    finite = F.forall("scores", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    share = F.when(F.col("kind") == "logit", softmax("scores")).when(total != 0, F.transform("scores", lambda x: x / total))
    rows = scores(spark, folder).where(finite).join(test, "user_id", "left_semi").select("user_id", "task", share.alias("p"))
    over = lambda places: sum((F.get("p", F.lit(k)) for k in places), F.lit(0.0))

    def mean(task: str, width: int, composite) -> Column:
        own = lambda k: F.when(F.col("task") == task, F.get("p", F.lit(k))).when(F.col("task") == "all", over(composite(k)))
        return F.array(*(F.avg(own(k)) for k in range(width))).alias(f"{task}_probs")

    number = lambda task: F.count(F.when(F.col("task").isin(task, "all"), F.col("p"))).cast("int").alias(f"n_{task}")
    blended = rows.where("p is not null").groupBy("user_id").agg(
        mean("age", N_AGE, lambda k: range(k, N_AGE * N_GENDER, N_AGE)), mean("gender", N_GENDER, lambda k: range(k * N_AGE, (k + 1) * N_AGE)), number("age"), number("gender"))
    found = materialize(blended.where("n_age > 0 and n_gender > 0").select(
        "user_id", first_argmax("age_probs").alias("predicted_age"), first_argmax("gender_probs").alias("predicted_gender"), "age_probs", "gender_probs", "n_age", "n_gender"))
    write_csv(found.select("user_id", "predicted_age", "predicted_gender").coalesce(1), out)
    if report is not None:
        undecided = test.join(found, "user_id", "left_anti")
        report.update(undecided=undecided, n_undecided=undecided.count())
    return found


# --------------------------------------------------------------- loss reports

def _label_prob(z: Column, label: Column) -> Column:
    return F.element_at(softmax(z), label + 1)


def cross_entropy_report(spark: SparkSession, folder: str, age_weight: float = 0.85) -> DataFrame:
    rows = clean_scores(spark, folder).where((F.col("kind") == "logit") & F.col("task").isin("age", "gender"))
    j = rows.join(labelled_users(spark, folder), "user_id").withColumn("_y", _label_of_task())
    sig = F.aggregate(
        F.transform("scores", lambda z, i: F.greatest(z, F.lit(0.0)) - z * F.when(i == F.col("_y"), 1.0).otherwise(0.0)
                    + F.log1p(F.exp(-F.abs(z)))),
        F.lit(0.0), lambda acc, x: acc + x)
    soft = -F.element_at(log_softmax("scores"), F.col("_y") + 1)
    per = j.groupBy("model", "task").agg(
        F.count(F.lit(1)).alias("n"), F.avg(sig).alias("sigmoid_loss"), F.avg(soft).alias("softmax_loss"))
    both = per.groupBy("model").agg(
        F.count(F.lit(1)).alias("_k"),
        F.sum(F.when(F.col("task") == "age", F.col("sigmoid_loss") * age_weight)
              .otherwise(F.col("sigmoid_loss") * (1 - age_weight))).alias("sigmoid_loss"),
        F.sum(F.when(F.col("task") == "age", F.col("softmax_loss") * age_weight)
              .otherwise(F.col("softmax_loss") * (1 - age_weight))).alias("softmax_loss"),
    ).where(F.col("_k") == 2).select(
        "model", F.lit("combined").alias("task"), F.lit(None).cast("long").alias("n"), "sigmoid_loss", "softmax_loss")
    return per.select("model", "task", F.col("n").cast("long"), "sigmoid_loss", "softmax_loss").unionByName(both)


def focal_loss_report(spark: SparkSession, folder: str, gamma: float = 2.0, eps: float = 1e-7) -> DataFrame:
    """Focal loss per (model, task): per-row weighted mean and the mean(alpha) * mean(loss) form."""
    rows = clean_scores(spark, folder).where((F.col("kind") == "logit") & F.col("task").isin(*FOCAL_ALPHA))
    j = rows.join(labelled_users(spark, folder), "user_id").withColumn("_y", _label_of_task())
    p = F.least(F.greatest(_label_prob(F.col("scores"), F.col("_y")), F.lit(eps)), F.lit(1 - eps))
    f = -F.pow(1 - p, gamma) * F.log(p)
    alpha = F.when(F.col("task") == "age", F.element_at(F.array(*[F.lit(a) for a in FOCAL_ALPHA["age"]]), F.col("_y") + 1)) \
        .otherwise(F.element_at(F.array(*[F.lit(a) for a in FOCAL_ALPHA["gender"]]), F.col("_y") + 1))
    return j.withColumns({"_f": f, "_a": alpha}).groupBy("model", "task").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("_a") * F.col("_f")).alias("weighted"),
        (F.avg("_a") * F.avg("_f")).alias("reference"),
    )


def tsa_threshold(t: float, schedule: str, k: int) -> float:
    import math
    a = {"linear": t, "exp": math.exp(5 * (t - 1)), "log": 1 - math.exp(-5 * t)}[schedule]
    return a * (1 - 1 / k) + 1 / k


def confidence_mask_report(spark: SparkSession, folder: str, t: float = 0.5, schedule: str = "linear") -> DataFrame:
    thr = tsa_threshold(t, schedule, 10)
    rows = clean_scores(spark, folder).where((F.col("kind") == "logit") & (F.col("task") == "age"))
    j = rows.join(labelled_users(spark, folder), "user_id").withColumn("_p", _label_prob(F.col("scores"), F.col("a")))
    kept = F.col("_p") <= thr
    return j.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(kept).alias("kept"),
        F.sum(F.when(kept, -F.log("_p")).otherwise(0.0)).alias("_l"),
    ).select("model", "n", "kept", (F.col("kept") / F.col("n")).alias("kept_share"),
             F.lit(thr).alias("threshold"), (F.col("_l") / F.greatest(F.col("kept"), F.lit(1))).alias("loss"))


def _consistency_pairs(spark: SparkSession, folder: str, ori_model: str, aug_model: str,
                       temperature: float, confidence: float) -> DataFrame:
    s = clean_scores(spark, folder).where(F.col("task") == "age")
    z = s.where(F.col("model") == ori_model).select("user_id", F.col("scores").alias("z"))
    q = s.where(F.col("model") == aug_model).select("user_id", F.col("scores").alias("q"))
    pairs = z.join(q, "user_id")
    floor_q = F.transform("q", lambda x: F.greatest(x, F.lit(1e-6)))
    tot = F.aggregate(floor_q, F.lit(0.0), lambda a, x: a + x)
    log_aug = F.transform(floor_q, lambda x: F.log(x / tot))
    t = 1.0 if temperature == -1 else temperature
    target = softmax("z", t)
    log_target = log_softmax("z", t)
    kl = F.aggregate(F.arrays_zip(target.alias("p"), log_target.alias("lp"), log_aug.alias("lq")),
                     F.lit(0.0), lambda a, x: a + x["p"] * (x["lp"] - x["lq"]))
    mask = F.lit(1.0) if confidence == -1 else (F.array_max(softmax("z")) > confidence).cast("double")
    return pairs.select("user_id", (kl * mask).alias("kl"), mask.alias("mask"))


def consistency_loss_report(spark: SparkSession, folder: str, ori_model: str = "joint-13000",
                            aug_model: str = "joint-18750", temperature: float = 0.85,
                            confidence: float = 0.8) -> DataFrame:
    p = _consistency_pairs(spark, folder, ori_model, aug_model, temperature, confidence)
    return p.agg(F.count(F.lit(1)).alias("n"), F.avg("mask").alias("confident"), F.avg("kl").alias("kl_mean")).select(
        "n", F.coalesce("confident", F.lit(0.0)).alias("confident"), F.coalesce("kl_mean", F.lit(0.0)).alias("kl_mean"))


def semi_supervised_total_loss(spark: SparkSession, folder: str, t: float = 1.0, coeff: float = 1.0) -> DataFrame:
    thr = t * 0.9 + 0.1
    rows = clean_scores(spark, folder).where(
        (F.col("kind") == "logit") & (F.col("task") == "age") & (F.col("model") == "joint-13000"))
    j = rows.join(labelled_users(spark, folder), "user_id").withColumn("_p", _label_prob(F.col("scores"), F.col("a")))
    sup = j.agg((F.sum(F.when(F.col("_p") <= thr, -F.log("_p")).otherwise(0.0))
                 / F.greatest(F.count_if(F.col("_p") <= thr), F.lit(1))).alias("sup"))
    unsup = _consistency_pairs(spark, folder, "joint-13000", "joint-18750", 0.85, 0.8).agg(
        F.coalesce(F.avg("kl"), F.lit(0.0)).alias("unsup"))
    s = sup.first()["sup"] or 0.0
    u = unsup.first()["unsup"]
    return spark.createDataFrame([(float(s), float(u), float(s + coeff * u))], "sup double, unsup double, total double")


def class_weight_search(spark: SparkSession, folder: str, model: str = "joint-18750") -> DataFrame:
    """Greedy per-class multipliers on age probabilities that raise dev accuracy.

    With the other weights fixed, a user's decision turns to the class at one
    candidate value and stays there.  Users are counted by that value, and running
    sums over at most 201 counts give the correct decisions for every candidate.
    Integer counts are compared, so ties resolve to the smallest value as in a
    sequential scan.
    """
    dev = dev_train_users(spark, folder).where(F.col("role") == "dev").select("user_id", (F.col("age") - 1).alias("a"))
    p = clean_scores(spark, folder).where((F.col("model") == model) & (F.col("task") == "age")).select("user_id", "scores")
    data = p.join(dev, "user_id").select("scores", "a").persist()
    n = data.count()
    cands = [round(k * 0.01, 2) for k in range(200)]
    w = [1.0] * 10

    def correct(weights: list[float]) -> int:
        warr = F.array(*[F.lit(x) for x in weights])
        prod = F.zip_with("scores", warr, lambda s, x: s * x)
        pred = F.array_position(prod, F.array_max(prod)) - 1
        return data.agg(F.count_if(pred == F.col("a"))).first()[0] or 0

    best = correct(w)
    rounds = 0
    while True:  # each round but the last one gets more users right, so this ends
        rounds += 1
        gained = False
        for c in range(10):
            others = F.transform("scores", lambda s, i: F.when(i != c, s * F.element_at(F.array(*[F.lit(x) for x in w]), i + 1)))
            rest = data.select("a", F.element_at("scores", c + 1).alias("own"), others.alias("others")).select(
                "a", "own", F.array_max("others").alias("high"), (F.array_position("others", F.array_max("others")) - 1).alias("rival"))
            wins = lambda v: (F.col("own") * v > F.col("high")) | ((F.col("own") * v == F.col("high")) & (F.col("rival") > c))
            turns = F.size(F.filter(F.array(*[F.lit(v) for v in cands]), lambda v: ~wins(v)))
            right = np.zeros((2, len(cands) + 1), dtype=np.int64)
            for r in rest.groupBy(turns.alias("k")).agg(F.count_if(F.col("a") == c).alias("own"), F.count_if(F.col("a") == F.col("rival")).alias("rival")).collect():
                right[:, r["k"]] = r["own"], r["rival"]
            # candidate k decides for the class where a user turns at k or before, else for the rival
            counts = (np.cumsum(right[0]) + right[1].sum() - np.cumsum(right[1]))[:-1]
            top = int(counts.max())
            if top > best:
                w[c] = cands[int(np.argmax(counts))]
                best = top
                gained = True
        if not gained:
            break
    data.unpersist()
    acc = best / n if n else None
    return spark.createDataFrame([(c, float(w[c]), acc, rounds) for c in range(10)],
                                 "class int, weight double, accuracy double, rounds int")


# ------------------------------------------------------------- training log

def checkpoint_history(spark: SparkSession, folder: str) -> DataFrame:
    log = read_distinct(spark, folder, "checkpoints")
    score = F.col("age_acc") + F.col("gender_acc")
    w = Window.partitionBy("run_id").orderBy("step")
    before = F.coalesce(F.max("score").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    h = log.withColumn("score", score).withColumn("best_before", before)
    h = h.withColumn("improved", F.coalesce(F.col("score") > F.col("best_before"), F.lit(False)))
    best = h.where(F.col("score").isNotNull()).groupBy("run_id").agg(
        F.min_by("step", F.struct(-F.col("score"), F.col("step"))).alias("_best_step"))
    return h.join(best, "run_id", "left").select(
        "run_id", "step", "score", "best_before", "improved",
        F.coalesce(F.col("step") == F.col("_best_step"), F.lit(False)).alias("is_best"))


def checkpoint_loss_blocks(spark: SparkSession, folder: str, block: int = 5000) -> DataFrame:
    """Mean training loss per run and block of ``block`` steps (NaN losses left out).

    ``block_start`` is the first step of the block; ``n`` counts the logged
    evaluations with a finite loss.
    """
    log = read_distinct(spark, folder, "checkpoints").where(~F.isnan("loss"))
    start = (F.floor(F.col("step") / block) * block).cast("long")
    return log.groupBy("run_id", start.alias("block_start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("loss").alias("mean_loss"))


# ------------------------------------------------------- outside prediction files

def align_predictions_to_users(predictions: DataFrame, input_order: DataFrame, order_cols: list[str]) -> DataFrame:
    """Key an unkeyed prediction file ``(line_no, ...)`` by the scored input's order.

    The input rows are ranked by ``order_cols``; line i of the file belongs to
    the input row of rank i.  Fails when the file and the input differ in size.
    """
    n_pred, n_in = predictions.count(), input_order.count()
    if n_pred != n_in:
        raise ValueError(f"prediction file has {n_pred} lines but the input has {n_in} rows")
    ranked = global_rank(input_order, order_cols, "line_no")
    return ranked.join(predictions, "line_no").drop("line_no")


def merge_prediction_shards(spark: SparkSession, folder_path: str, out: str,
                            columns: tuple[str, ...] = ("user_id", "predicted_age", "predicted_gender"),
                            report: dict | None = None, single_file: bool = False) -> DataFrame:
    """Stack every CSV shard (file name containing 'csv') of a folder, matching columns by header name.

    Each file's header line gives its column order; values are read by name, so
    shards with extra or reordered columns merge correctly.  All rows are kept.
    The merged rows are written as headed CSV to ``out`` (outside the input
    folder); ``single_file`` asks for one file, written by one task.
    """
    from seqtide.sources.tagged import read_numbered_lines

    lines = read_numbered_lines(spark, f"{folder_path.rstrip('/')}/*csv*")
    width = lines.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = lines.withColumn("_v", F.from_csv("line", schema, {"header": "false", "quote": '"', "escape": '"'}))
    parsed = parsed.withColumn("_a", F.array(*[F.col(f"_v.c{i}") for i in range(width)]))
    headers = parsed.where(F.col("line_no") == 0).select("file", F.col("_a").alias("_h"))
    for c in columns:
        missing = headers.where(~F.array_contains("_h", c)).select("file").limit(1).collect()
        if missing:
            raise ValueError(f"shard {missing[0]['file']} lacks column {c}")
    data = parsed.where(F.col("line_no") > 0).join(F.broadcast(headers) if headers.count() < 100000 else headers, "file")
    merged = data.select(*[
        F.element_at("_a", F.array_position("_h", c).cast("int")).cast("long" if c == "user_id" else "int").alias(c)
        for c in columns])
    # saved first, so that the task which writes the single file only copies rows
    merged = materialize(merged)
    write_csv(merged.coalesce(1) if single_file else merged, out)
    if report is not None:
        report["repeated"] = merged.groupBy("user_id").count().where(F.col("count") > 1)
        report["repeated_users"] = report["repeated"].count()
    return merged


# ---------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

_DECISION = "CASE WHEN len(list_filter(scores, lambda x: isnan(x))) > 0 THEN NULL ELSE list_position(scores, list_max(scores)) END"
_LABELLED = """(SELECT user_id, age - 1 AS a, gender - 1 AS g FROM (SELECT DISTINCT * FROM user_seqs)
    WHERE split = 'train' AND age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2)"""
_CLEAN = "(SELECT DISTINCT * FROM class_scores WHERE len(list_filter(scores, lambda x: isnan(x))) = 0)"
_DEV = f"""(SELECT v.user_id, v.a + 1 AS age, v.g + 1 AS gender FROM
    (SELECT *, row_number() OVER (ORDER BY user_id) - 1 AS rn, count(*) OVER () AS n FROM {_LABELLED}) v
    WHERE rn < n // 5)"""

COMPOSITE_LABEL_DECODE_SQL = f"""
WITH d AS (SELECT user_id, model, {_DECISION} - 1 AS c FROM (SELECT DISTINCT * FROM class_scores) WHERE task = 'all')
SELECT user_id, model, CAST(c AS INTEGER) AS c, CAST(c % 10 + 1 AS INTEGER) AS predicted_age,
       CAST(c // 10 + 1 AS INTEGER) AS predicted_gender
FROM d
"""

DEV_ACCURACY_REPORT_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM class_scores),
k AS (SELECT user_id, model, task, {_DECISION} AS k FROM s),
d AS (SELECT user_id, model,
             max(CASE WHEN task = 'age' THEN k WHEN task = 'all' THEN (k - 1) % 10 + 1 END) AS pa,
             max(CASE WHEN task = 'gender' THEN k WHEN task = 'all' THEN (k - 1) // 10 + 1 END) AS pg
      FROM k GROUP BY ALL),
j AS (SELECT d.*, dev.age, dev.gender FROM d JOIN {_DEV} dev USING (user_id)),
m AS (SELECT DISTINCT model FROM s)
SELECT m.model, count(j.pa) AS n_age,
       avg(CASE WHEN j.pa IS NOT NULL THEN CAST(j.pa = j.age AS DOUBLE) END) AS age_acc,
       count(j.pg) AS n_gender,
       avg(CASE WHEN j.pg IS NOT NULL THEN CAST(j.pg = j.gender AS DOUBLE) END) AS gender_acc,
       age_acc + gender_acc AS acc_sum
FROM m LEFT JOIN j USING (model) GROUP BY m.model
"""

FOCAL_LOSS_REPORT_SQL = f"""
WITH r AS (SELECT s.model, s.task, s.scores, CASE WHEN s.task = 'age' THEN l.a ELSE l.g END AS y
           FROM {_CLEAN} s JOIN {_LABELLED} l USING (user_id)
           WHERE s.kind = 'logit' AND s.task IN ('age', 'gender')),
m AS (SELECT *, list_max(scores) AS mx FROM r),
p AS (SELECT *, least(greatest(exp(scores[y + 1] - mx) / list_sum(list_transform(scores, lambda z: exp(z - mx))), 1e-7),
                      1 - 1e-7) AS p FROM m),
f AS (SELECT model, task, -pow(1 - p, 2) * ln(p) AS f,
             CASE WHEN task = 'age' THEN [0.35195, 1.49271, 2.02909, 1.50578, 1.30667, 1.01720, 0.66711, 0.31967,
                                          0.19474, 0.11508][y + 1]
                  ELSE [2.0, 1.0][y + 1] END AS alpha FROM p)
SELECT model, task, count(*) AS n, avg(alpha * f) AS weighted, avg(alpha) * avg(f) AS reference
FROM f GROUP BY model, task
"""

CONFIDENCE_MASK_REPORT_SQL = f"""
WITH r AS (SELECT s.model, s.scores, l.a AS y FROM {_CLEAN} s JOIN {_LABELLED} l USING (user_id)
           WHERE s.kind = 'logit' AND s.task = 'age'),
m AS (SELECT *, list_max(scores) AS mx FROM r),
p AS (SELECT model, exp(scores[y + 1] - mx) / list_sum(list_transform(scores, lambda z: exp(z - mx))) AS p FROM m)
SELECT model, count(*) AS n, count(*) FILTER (WHERE p <= 0.55) AS kept,
       count(*) FILTER (WHERE p <= 0.55) / count(*) AS kept_share, CAST(0.55 AS DOUBLE) AS threshold,
       coalesce(sum(-ln(p)) FILTER (WHERE p <= 0.55), 0) / greatest(count(*) FILTER (WHERE p <= 0.55), 1) AS loss
FROM p GROUP BY model
"""

CHECKPOINT_LOSS_BLOCKS_SQL = """
SELECT run_id, CAST(floor(step / 5000) * 5000 AS BIGINT) AS block_start, count(*) AS n, avg(loss) AS mean_loss
FROM (SELECT DISTINCT * FROM checkpoints) WHERE isfinite(loss) GROUP BY ALL
"""

CHECKPOINT_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM checkpoints),
s AS (SELECT run_id, step, age_acc + gender_acc AS score FROM l),
b AS (SELECT *, coalesce(max(score) OVER (PARTITION BY run_id ORDER BY step
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS best_before,
             max(score) OVER (PARTITION BY run_id) AS mx FROM s)
SELECT run_id, step, score, best_before, coalesce(score > best_before, false) AS improved,
       coalesce(step = min(CASE WHEN score = mx THEN step END) OVER (PARTITION BY run_id), false) AS is_best
FROM b
"""

CROSS_ENTROPY_REPORT_SQL = f"""
WITH r AS (SELECT s.model, s.task, s.scores, CASE WHEN s.task = 'age' THEN l.a ELSE l.g END AS y
           FROM {_CLEAN} s JOIN {_LABELLED} l USING (user_id)
           WHERE s.kind = 'logit' AND s.task IN ('age', 'gender')),
m AS (SELECT *, list_max(scores) AS mx FROM r),
p AS (SELECT model, task,
             list_sum(list_transform(scores, lambda z, i: greatest(z, 0) - z * CASE WHEN i - 1 = y THEN 1 ELSE 0 END
                                                          + ln(1 + exp(-abs(z))))) AS sig,
             -(scores[y + 1] - mx - ln(list_sum(list_transform(scores, lambda z: exp(z - mx))))) AS soft
      FROM m),
per AS (SELECT model, task, count(*) AS n, avg(sig) AS sigmoid_loss, avg(soft) AS softmax_loss FROM p GROUP BY ALL)
SELECT model, task, n, sigmoid_loss, softmax_loss FROM per
UNION ALL
SELECT model, 'combined', CAST(NULL AS BIGINT),
       CAST(sum(CASE WHEN task = 'age' THEN 0.85 ELSE 0.15 END * sigmoid_loss) AS DOUBLE),
       CAST(sum(CASE WHEN task = 'age' THEN 0.85 ELSE 0.15 END * softmax_loss) AS DOUBLE)
FROM per GROUP BY model HAVING count(*) = 2
"""

_PAIRS_KL = f"""
s AS (SELECT * FROM {_CLEAN} WHERE task = 'age'),
p AS (SELECT a.user_id, a.scores AS z, b.scores AS q FROM s a JOIN s b USING (user_id)
      WHERE a.model = 'joint-13000' AND b.model = 'joint-18750'),
t AS (SELECT *, list_max(z) AS mz, list_max(list_transform(z, lambda x: x / 0.85)) AS mt,
             list_transform(q, lambda x: greatest(x, 1e-6)) AS fq FROM p),
u AS (SELECT *, list_sum(fq) AS sq, ln(list_sum(list_transform(z, lambda x: exp(x / 0.85 - mt)))) AS lset,
             list_sum(list_transform(z, lambda x: exp(x - mz))) AS se FROM t),
w AS (SELECT CASE WHEN 1.0 / se > 0.8 THEN 1.0 ELSE 0.0 END AS mask,
             list_sum(list_transform(z, lambda x, i: exp(x / 0.85 - mt - lset)
                                        * ((x / 0.85 - mt - lset) - ln(fq[i] / sq)))) AS kl FROM u)
"""

CONSISTENCY_LOSS_REPORT_SQL = f"""
WITH {_PAIRS_KL}
SELECT count(*) AS n, coalesce(avg(mask), 0.0) AS confident, coalesce(avg(kl * mask), 0.0) AS kl_mean FROM w
"""

SEMI_SUPERVISED_TOTAL_LOSS_SQL = f"""
WITH {_PAIRS_KL},
r AS (SELECT c.scores, l.a AS y FROM {_CLEAN} c JOIN {_LABELLED} l USING (user_id)
      WHERE c.kind = 'logit' AND c.task = 'age' AND c.model = 'joint-13000'),
pr AS (SELECT exp(scores[y + 1] - list_max(scores))
              / list_sum(list_transform(scores, lambda x: exp(x - list_max(scores)))) AS p FROM r),
sup AS (SELECT CAST(coalesce(sum(-ln(p)) FILTER (WHERE p <= 1.0), 0) AS DOUBLE)
               / greatest(count(*) FILTER (WHERE p <= 1.0), 1) AS sup FROM pr),
uns AS (SELECT coalesce(avg(kl * mask), 0.0) AS unsup FROM w)
SELECT sup, unsup, sup + unsup AS total FROM sup, uns
"""

SUBMIT_BEST_MODEL_SQL = """
WITH s AS (SELECT DISTINCT ON (user_id, model, task) * FROM (SELECT * FROM class_scores UNION ALL BY NAME SELECT * FROM dev_scores)),
k AS (SELECT user_id, model, task, list_position(scores, list_max(scores)) AS k FROM s WHERE len(list_filter(scores, lambda x: isnan(x))) = 0),
d AS (SELECT user_id, model,
             max(CASE task WHEN 'age' THEN k WHEN 'all' THEN (k - 1) % 10 + 1 END) AS age,
             max(CASE task WHEN 'gender' THEN k WHEN 'all' THEN (k - 1) // 10 + 1 END) AS gender FROM k GROUP BY ALL),
v AS (SELECT DISTINCT user_id, age, gender FROM user_seqs WHERE split = 'train' AND age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2),
dev AS (SELECT * FROM v QUALIFY row_number() OVER (ORDER BY user_id) <= (SELECT count(*) // 5 FROM v)),
a AS (SELECT model, avg((d.age = dev.age)::INT) + avg((d.gender = dev.gender)::INT) AS total FROM d JOIN dev USING (user_id) GROUP BY model)
SELECT user_id, model, age::INT AS predicted_age, gender::INT AS predicted_gender FROM d
WHERE model = (SELECT model FROM a WHERE total IS NOT NULL ORDER BY total DESC, model LIMIT 1)
  AND age IS NOT NULL AND gender IS NOT NULL AND user_id IN (SELECT user_id FROM user_seqs WHERE split = 'test')
"""
