"""Holdout evaluation jobs over the model trial scores (one group per ``model_id``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shockcast.operators import metrics as m
from shockcast.sources.tables import Inputs

SCORED_CTE = """
WITH s AS (
  SELECT DISTINCT model_id, row_id, label, score FROM model_scores
  WHERE label IN (0, 1) AND isfinite(score)
), c AS (
  SELECT model_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM s GROUP BY 1, 2
), cum AS (
  SELECT *,
    sum(pos) OVER (PARTITION BY model_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
    sum(neg) OVER (PARTITION BY model_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
    sum(pos) OVER (PARTITION BY model_id) AS P,
    sum(neg) OVER (PARTITION BY model_id) AS N,
    lead(pos) OVER (PARTITION BY model_id ORDER BY score DESC) AS npos,
    lead(neg) OVER (PARTITION BY model_id ORDER BY score DESC) AS nneg,
    row_number() OVER (PARTITION BY model_id ORDER BY score DESC) AS rn,
    count(*) OVER (PARTITION BY model_id) AS cnt
  FROM c
), cand AS (
  SELECT model_id, score AS t, tp, fp, P, N FROM cum WHERE P > 0 AND N > 0
  UNION ALL
  SELECT DISTINCT model_id, 'inf'::DOUBLE, 0, 0, P, N FROM cum WHERE P > 0 AND N > 0
), youden AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY tp * N - fp * P DESC, t DESC) AS rk FROM cand)
  WHERE rk = 1
), confusion AS (
  SELECT y.model_id, y.t AS threshold,
    count(*) FILTER (WHERE s.label = 0 AND s.score < y.t) AS tn,
    count(*) FILTER (WHERE s.label = 0 AND s.score >= y.t) AS fp,
    count(*) FILTER (WHERE s.label = 1 AND s.score < y.t) AS fn,
    count(*) FILTER (WHERE s.label = 1 AND s.score >= y.t) AS tp
  FROM youden y JOIN s ON s.model_id = y.model_id GROUP BY 1, 2
), ranks AS (
  SELECT model_id, label,
    rank() OVER (PARTITION BY model_id ORDER BY score) + (count(*) OVER (PARTITION BY model_id, score) - 1) / 2.0 AS r
  FROM s
), auc AS (
  SELECT model_id, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
    CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
      (sum(r) FILTER (WHERE label = 1)
       - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
      / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0))::DOUBLE END AS auc
  FROM ranks GROUP BY model_id
), rates AS (
  SELECT model_id, threshold, tn, fp, fn, tp,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0.0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0.0 END AS recall,
    CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE ELSE 0.0 END AS f1,
    (tp + tn) / (tn + fp + fn + tp)::DOUBLE AS accuracy
  FROM confusion
)"""

ROC_AUC_SQL = SCORED_CTE + "SELECT model_id, positives, negatives, auc, 2 * auc - 1 AS gini FROM auc"

ROC_CURVE_SQL = SCORED_CTE + """
, kept AS (SELECT * FROM cum WHERE P > 0 AND N > 0 AND (rn = 1 OR rn = cnt OR npos <> pos OR nneg <> neg))
SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY score DESC) AS INTEGER) AS point,
       score AS threshold, fp / N::DOUBLE AS fpr, tp / P::DOUBLE AS tpr FROM kept
UNION ALL
SELECT DISTINCT model_id, 0 AS point, 'inf'::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM kept
"""

YOUDEN_THRESHOLD_SQL = SCORED_CTE + """
SELECT model_id, t AS threshold, tp / P::DOUBLE AS tpr, fp / N::DOUBLE AS fpr FROM youden
"""

CONFUSION_MATRIX_SQL = SCORED_CTE + "SELECT model_id, threshold, tn, fp, fn, tp FROM confusion"

CLASSIFICATION_METRICS_SQL = SCORED_CTE + "SELECT model_id, precision, recall, f1, accuracy FROM rates"

EVALUATION_REPORT_SQL = SCORED_CTE + """
SELECT a.model_id, a.positives, a.negatives, a.auc, 2 * a.auc - 1 AS gini, r.threshold,
       r.tn, r.fp, r.fn, r.tp, r.precision, r.recall, r.f1, r.accuracy
FROM auc a LEFT JOIN rates r ON a.model_id = r.model_id
"""

SCORE_CALIBRATION_SQL = SCORED_CTE + """
SELECT model_id, CAST(least(floor(score * 10 + 1e-12), 9) AS INTEGER) AS band, count(*) AS rows, avg(score) AS mean_score,
       avg(label) AS shock_rate
FROM s WHERE score BETWEEN 0 AND 1 GROUP BY 1, 2
"""

AUC_INTERVALS_SQL = """
WITH s AS (
  SELECT DISTINCT model_id, row_id, label, score FROM model_scores WHERE label IN (0, 1) AND isfinite(score)
), sizes AS (
  SELECT model_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives FROM s GROUP BY 1
), c AS (
  SELECT model_id, label, score, count(*) AS n FROM s GROUP BY ALL
), placed AS (
  SELECT a.model_id, a.label, a.score, a.n,
         sum(b.n * CASE WHEN a.score = b.score THEN 0.5 WHEN (a.score > b.score) = (a.label = 1) THEN 1 ELSE 0 END) / sum(b.n) AS placement
  FROM c a JOIN c b ON a.model_id = b.model_id AND a.label <> b.label GROUP BY ALL
), spread AS (
  SELECT model_id, label, sum(n * placement) / sum(n) AS mean, sum(n) AS n FROM placed GROUP BY ALL
), variance AS (
  SELECT model_id, label, any_value(m.mean) AS mean, sum(p.n * (placement - mean) ^ 2) / nullif(any_value(m.n) - 1, 0) / any_value(m.n) AS part
  FROM placed p JOIN spread m USING (model_id, label) GROUP BY ALL
), joined AS (
  SELECT z.*, p.mean AS auc, CASE WHEN positives > 1 AND negatives > 1 THEN sqrt(p.part + q.part) END AS std_error
  FROM sizes z LEFT JOIN variance p ON z.model_id = p.model_id AND p.label = 1 LEFT JOIN variance q ON z.model_id = q.model_id AND q.label = 0
)
SELECT *, CASE WHEN std_error IS NOT NULL THEN greatest(auc - 1.959964 * std_error, 0) END AS lower,
       CASE WHEN std_error IS NOT NULL THEN least(auc + 1.959964 * std_error, 1) END AS upper
FROM joined
"""


def auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence interval of each model trial's AUC, to see whether the best trial is better by more than luck."""
    return m.auc_intervals(m.scored_rows(Inputs(spark, data_dir).model_scores))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.roc_points(m.scored_rows(Inputs(spark, data_dir).model_scores))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and Gini of each model trial's holdout scores."""
    return m.roc_auc(m.scored_rows(Inputs(spark, data_dir).model_scores))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC points of each model trial, starting at +Infinity."""
    return m.roc_curve(_points(spark, data_dir))


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold maximising tpr - fpr for each model trial."""
    return m.confusion_at_youden(_points(spark, data_dir)).select("model_id", "threshold", "tpr", "fpr")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN and TP at each model's Youden threshold."""
    return m.confusion_at_youden(_points(spark, data_dir)).select("model_id", "threshold", "tn", "fp", "fn", "tp")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy at each model's Youden threshold."""
    counts = m.confusion_at_youden(_points(spark, data_dir))
    return m.rates_from_counts(counts).select("model_id", "precision", "recall", "f1", "accuracy")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One holdout report row per model trial."""
    return m.evaluation_report(m.scored_rows(Inputs(spark, data_dir).model_scores))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often shocks came against how likely they were said to be, per model trial and tenth of the scores."""
    return m.calibration(m.scored_rows(Inputs(spark, data_dir).model_scores))
