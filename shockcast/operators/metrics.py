"""Holdout evaluation: ROC, AUC, Youden threshold and confusion-based metrics.

All metrics work on a table of ``(label, score)`` rows with optional group
keys (one group per model trial), so many models are evaluated in one job.

Scale plan. Rows are first reduced to counts per (group, distinct score), a
combinable aggregate. Cumulative counts along the score axis are needed for
the curve; a per-group window over all distinct scores would put a large
model in one task, so the score axis is cut into fixed buckets: bucket
totals (a few thousand rows per group) give each bucket's offset, and the
running sums inside each bucket run in parallel across buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shockcast.functions.numeric import is_finite

SCORE_BUCKETS = 4096
_CLAMP = 1e9


def scored_rows(scores: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows with a 0/1 label and a finite score; exact repeated rows count once."""
    return (scores.where(F.col(label).isin(0, 1) & is_finite(score)).distinct())


def _bucket(score: Column, buckets: int) -> Column:
    # Monotone in the score, so bucket order agrees with score order.
    clamped = F.least(F.greatest(score, F.lit(-_CLAMP)), F.lit(_CLAMP))
    return F.floor(clamped * F.lit(buckets)).cast("long")


def score_counts(scored: DataFrame, by: Sequence[str], label: str = "label",
                 score: str = "score") -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return (scored.groupBy(*by, F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")))


def roc_points(scored: DataFrame, by: Sequence[str] = ("model_id",), label: str = "label",
               score: str = "score", buckets: int = SCORE_BUCKETS) -> DataFrame:
    """One candidate ROC point per group and distinct score.

    Columns: ``by, score, pos, neg, tp, fp, P, N, keep`` where ``tp``/``fp``
    count rows with a score at or above this one, and ``keep`` is false for
    inner points whose count steps into and out of them are equal.
    """
    by = list(by)
    counts = score_counts(scored, by, label, score).withColumn("bucket", _bucket(F.col("score"), buckets))

    per_bucket = (counts.groupBy(*by, "bucket")
                  .agg(F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"),
                       F.max_by(F.struct("pos", "neg"), "score").alias("b_top")))
    wb = Window.partitionBy(*by).orderBy(F.col("bucket").desc())
    above = wb.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = per_bucket.select(
        *by, "bucket",
        F.coalesce(F.sum("b_pos").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("b_neg").over(above), F.lit(0)).alias("neg_above"),
        F.sum("b_pos").over(whole).alias("P"),
        F.sum("b_neg").over(whole).alias("N"),
        F.lead("b_top").over(wb).alias("next_top"))

    wi = Window.partitionBy(*by, "bucket").orderBy(F.col("score").desc())
    upto = wi.rowsBetween(Window.unboundedPreceding, 0)
    pts = counts.join(offsets, by + ["bucket"])
    nxt = F.coalesce(F.lead(F.struct("pos", "neg")).over(wi), F.col("next_top"))
    pts = (pts.withColumn("tp", F.col("pos_above") + F.sum("pos").over(upto))
              .withColumn("fp", F.col("neg_above") + F.sum("neg").over(upto))
              .withColumn("__next", nxt))
    first = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    last = (F.col("tp") == F.col("P")) & (F.col("fp") == F.col("N"))
    same_step = (F.col("__next.pos") == F.col("pos")) & (F.col("__next.neg") == F.col("neg"))
    keep = first | last | ~F.coalesce(same_step, F.lit(False))
    return pts.select(*by, "bucket", "score", "pos", "neg", "tp", "fp", "P", "N", keep.alias("keep"))


def roc_auc(scored: DataFrame, by: Sequence[str] = ("model_id",), label: str = "label",
            score: str = "score") -> DataFrame:
    """AUC and Gini per group; ties count one half; null without both classes.

    For each distinct score, its negatives beat the positives scored strictly
    higher and tie half of those at the same score. The sum is a plain
    aggregate of the per-score counts, so no running window is needed.
    """
    by = list(by)
    pts = roc_points(scored, by, label, score)
    pair = F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos") / F.lit(2.0))
    out = (pts.groupBy(*by)
           .agg(F.first("P").alias("positives"), F.first("N").alias("negatives"),
                F.sum(pair).alias("__wins")))
    pn = F.col("positives").cast("double") * F.col("negatives")
    auc = F.when(pn > 0, F.col("__wins") / pn)
    return (out.withColumn("auc", auc).withColumn("gini", F.lit(2.0) * F.col("auc") - F.lit(1.0))
            .select(*by, "positives", "negatives", "auc", "gini"))


def auc_intervals(scored: DataFrame, by: Sequence[str] = ("model_id",), width: float = 1.959964) -> DataFrame:
    """AUC per group with its standard error and confidence interval (95% by default).

    A row's placement is the share of the other class that it is ranked rightly against, ties counting half. The
    error follows from how much the placements of each class vary. It is null with fewer than two rows of a class.
    """
    by = list(by)
    points = roc_points(scored, by).join(roc_auc(scored, by).select(*by, "auc"), by)
    right_pos = F.try_divide(F.col("N") - F.col("fp") + F.col("neg") / 2, "N")
    right_neg = F.try_divide(F.col("tp") - F.col("pos") / 2, "P")
    spread = lambda rows, right: F.sum(F.col(rows) * (right - F.col("auc")) ** 2)
    totals = points.groupBy(*by, F.col("P").alias("positives"), F.col("N").alias("negatives"), "auc").agg(
        spread("pos", right_pos).alias("pos"), spread("neg", right_neg).alias("neg"))
    part = lambda total, rows: F.when((F.col("positives") > 1) & (F.col("negatives") > 1), F.try_divide(F.col(total), F.col(rows) - 1) / F.col(rows))
    out = totals.withColumn("std_error", F.sqrt(part("pos", "positives") + part("neg", "negatives")))
    margin = width * F.col("std_error")
    return out.select(*by, "positives", "negatives", "auc", "std_error",
                      F.when(margin.isNotNull(), F.greatest(F.col("auc") - margin, F.lit(0.0))).alias("lower"),
                      F.when(margin.isNotNull(), F.least(F.col("auc") + margin, F.lit(1.0))).alias("upper"))


def roc_curve(points: DataFrame, by: Sequence[str] = ("model_id",),
              buckets_col: str = "bucket") -> DataFrame:
    """Kept ROC points numbered from 1, after a first point at +Infinity (point 0).

    Point numbers come from per-bucket kept counts and their running offsets,
    so numbering stays parallel across buckets.
    """
    by = list(by)
    both = points.where((F.col("P") > 0) & (F.col("N") > 0))
    kept = both.where("keep")
    per_bucket = kept.groupBy(*by, buckets_col).agg(F.count(F.lit(1)).alias("k"))
    wb = Window.partitionBy(*by).orderBy(F.col(buckets_col).desc())
    offsets = per_bucket.select(*by, buckets_col, F.coalesce(
        F.sum("k").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("k_above"))
    wi = Window.partitionBy(*by, buckets_col).orderBy(F.col("score").desc())
    numbered = (kept.join(offsets, by + [buckets_col])
                .withColumn("point", (F.col("k_above") + F.row_number().over(wi)).cast("int")))
    body = numbered.select(*by, "point", F.col("score").alias("threshold"),
                           (F.col("fp") / F.col("N")).alias("fpr"),
                           (F.col("tp") / F.col("P")).alias("tpr"))
    start = (both.select(*by).distinct()
             .select(*by, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
                     F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return body.unionByName(start)


def youden(points: DataFrame, by: Sequence[str] = ("model_id",)) -> DataFrame:
    """Point maximising ``tpr - fpr``; ties go to the highest threshold.

    ``tpr - fpr`` is compared as the exact integer ``tp * N - fp * P``. The
    point at +Infinity (value 0) is always a candidate, so the threshold is
    +Infinity when no point beats chance.
    """
    by = list(by)
    both = points.where((F.col("P") > 0) & (F.col("N") > 0))
    j = (F.col("tp").cast("decimal(38,0)") * F.col("N") - F.col("fp").cast("decimal(38,0)") * F.col("P"))
    best = (both.groupBy(*by)
            .agg(F.max(F.struct(j.alias("j"), F.col("score").alias("t"), "tp", "fp")).alias("b"),
                 F.first("P").alias("P"), F.first("N").alias("N")))
    beats = F.col("b.j") > 0
    return best.select(
        *by,
        F.when(beats, F.col("b.t")).otherwise(F.lit(float("inf"))).alias("threshold"),
        F.when(beats, F.col("b.tp")).otherwise(F.lit(0)).cast("long").alias("tp"),
        F.when(beats, F.col("b.fp")).otherwise(F.lit(0)).cast("long").alias("fp"),
        "P", "N")


def confusion_at_youden(points: DataFrame, by: Sequence[str] = ("model_id",)) -> DataFrame:
    """TN, FP, FN, TP when predicting 1 for ``score >= threshold`` at the Youden point.

    The counts at the chosen point are its running totals, so the scored rows
    are not scanned again.
    """
    y = youden(points, by)
    return y.select(*by, "threshold",
                    (F.col("N") - F.col("fp")).alias("tn"), F.col("fp").alias("fp"),
                    (F.col("P") - F.col("tp")).alias("fn"), F.col("tp").alias("tp"),
                    (F.col("tp") / F.col("P")).alias("tpr"), (F.col("fp") / F.col("N")).alias("fpr"))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def rates_from_counts(df: DataFrame) -> DataFrame:
    """Precision, recall, F1 (positive class) and accuracy from tn/fp/fn/tp columns."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    return (df.withColumn("precision", _ratio(tp, tp + fp))
              .withColumn("recall", _ratio(tp, tp + fn))
              .withColumn("f1", _ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn))
              .withColumn("accuracy", _ratio(tp + tn, tn + fp + fn + tp)))


def apply_threshold(scored: DataFrame, threshold: Column, score: str = "score",
                    out: str = "prediction") -> DataFrame:
    """Predict 1 when ``score >= threshold``."""
    return scored.withColumn(out, (F.col(score) >= threshold).cast("int"))


def evaluation_report(scored: DataFrame, by: Sequence[str] = ("model_id",), label: str = "label",
                      score: str = "score") -> DataFrame:
    """One row per group: AUC, Gini, Youden threshold, confusion counts and rates.

    Groups lacking a class keep their row with null metrics.
    """
    by = list(by)
    pts = roc_points(scored, by, label, score)
    pair = F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos") / F.lit(2.0))
    j = (F.col("tp").cast("decimal(38,0)") * F.col("N") - F.col("fp").cast("decimal(38,0)") * F.col("P"))
    agg = (pts.groupBy(*by)
           .agg(F.first("P").alias("positives"), F.first("N").alias("negatives"),
                F.sum(pair).alias("__wins"),
                F.max(F.struct(j.alias("j"), F.col("score").alias("t"), "tp", "fp")).alias("b")))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    beats = F.col("b.j") > 0
    tp = F.when(beats, F.col("b.tp")).otherwise(F.lit(0)).cast("long")
    fp = F.when(beats, F.col("b.fp")).otherwise(F.lit(0)).cast("long")
    auc = F.col("__wins") / (F.col("positives").cast("double") * F.col("negatives"))
    out = agg.select(
        *by, "positives", "negatives",
        F.when(both, auc).alias("auc"),
        F.when(both, F.lit(2.0) * auc - F.lit(1.0)).alias("gini"),
        F.when(both, F.when(beats, F.col("b.t")).otherwise(F.lit(float("inf")))).alias("threshold"),
        F.when(both, F.col("negatives") - fp).alias("tn"), F.when(both, fp).alias("fp"),
        F.when(both, F.col("positives") - tp).alias("fn"), F.when(both, tp).alias("tp"))
    out = rates_from_counts(out)
    for c in ("precision", "recall", "f1", "accuracy"):
        out = out.withColumn(c, F.when(both, F.col(c)))
    return out


def calibration(scored: DataFrame, by: Sequence[str] = ("model_id",), label: str = "label", score: str = "score",
                bands: int = 10) -> DataFrame:
    """Mean score and share of positives per group and equally wide band of scores; the last band includes 1.

    Scores outside 0 to 1 are no probabilities and are left out.
    """
    band = sum((F.col(score) >= b / bands).cast("int") for b in range(1, bands)) + F.lit(0)
    return (scored.where(F.col(score).between(0, 1)).groupBy(*by, band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"), F.avg(F.col(label).cast("double")).alias("shock_rate")))
