"""DuckDB reference SQL for the ``evaluation`` queries with exact results."""

VALID_SCORES = "(SELECT DISTINCT model, row_id, scored_at, probability FROM model_scores WHERE probability BETWEEN 0 AND 1)"
LABELLED_SCORES = f"(SELECT s.*, churn, tariff FROM {VALID_SCORES} s JOIN subscribers USING (row_id) WHERE churn IN (0, 1))"

CONFUSION_COUNTS = """
    count(*) FILTER (probability > 0.5 AND churn = 1) AS tp, count(*) FILTER (probability > 0.5 AND churn = 0) AS fp,
    count(*) FILTER (probability <= 0.5 AND churn = 1) AS fn,
    count(*) FILTER (probability <= 0.5 AND churn = 0) AS tn"""


def _metrics_sql(scores: str, group_by: str = "model") -> str:
    """Build a subquery of classification metrics per group. ROC AUC uses the rank-sum statistic."""
    return f"""(
    SELECT {group_by}, count(*) AS row_count, {CONFUSION_COUNTS}, (tp + tn) / row_count AS accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
           (sum(churn * mid_rank) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
           avg(churn) AS churn_rate, avg(probability) AS mean_probability,
           avg((probability - churn) ** 2) AS brier_score,
           avg(-ln(greatest(1e-15, if(churn = 1, probability, 1 - probability)))) AS log_loss
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY probability)
                    + (count(*) OVER (PARTITION BY {group_by}, probability) - 1) / 2 AS mid_rank FROM {scores})
    GROUP BY {group_by})"""


CONFUSION_METRICS = f"""
SELECT model, tp, fp, fn, tn, accuracy, "precision", recall, f1, specificity,
       (recall + specificity) / 2 AS balanced_accuracy
FROM {_metrics_sql(LABELLED_SCORES)}"""

PER_CLASS_REPORT = f"""
WITH classes AS (
    SELECT model, class::VARCHAR AS report_line, coalesce(avg((churn = class)::INT) FILTER (said = class), 0) AS p,
           coalesce(avg((said = class)::INT) FILTER (churn = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, count(*) FILTER (churn = class) AS n
    FROM (SELECT *, (probability > 0.5)::INT AS said, unnest([0, 1]) AS class FROM {LABELLED_SCORES}) GROUP BY model, class)
SELECT model, report_line, p AS "precision", r AS recall, f AS f1, n AS support FROM classes
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY model"""

_THRESHOLDS_CTE = f"""thresholds AS (
    SELECT model, row_number() OVER falling AS point_no, probability AS threshold,
           (sum(count(*)) OVER falling)::BIGINT AS flagged_rows,
           sum(sum(churn)) OVER falling / flagged_rows AS hit_share,
           sum(sum(churn)) OVER falling / nullif(sum(sum(churn)) OVER (PARTITION BY model), 0) AS tpr,
           sum(sum(1 - churn)) OVER falling / nullif(sum(sum(1 - churn)) OVER (PARTITION BY model), 0) AS fpr
    FROM {LABELLED_SCORES} GROUP BY model, probability WINDOW falling AS (PARTITION BY model ORDER BY probability DESC))"""

ROC_POINTS = f"""
WITH {_THRESHOLDS_CTE}
SELECT model, point_no, threshold, fpr, tpr FROM thresholds
UNION ALL
SELECT model, 0, NULL, 0, 0 FROM thresholds WHERE point_no = 1"""

PRECISION_RECALL_POINTS = f"""
WITH {_THRESHOLDS_CTE}
SELECT model, point_no, threshold, flagged_rows, hit_share AS "precision", tpr AS recall FROM thresholds
UNION ALL
SELECT model, 0, NULL, 0, 1, 0 FROM thresholds WHERE point_no = 1"""

CALIBRATION_BINS = f"""
SELECT model, bin, count(*) AS row_count, avg(probability) AS mean_probability, avg(churn) AS churn_rate,
       avg(abs(churn_rate - mean_probability)) OVER (PARTITION BY model) AS calibration_error
FROM (SELECT *, len(list_filter(range(1, 10), lambda tenths: tenths / 10 < probability)) AS bin FROM {LABELLED_SCORES})
GROUP BY model, bin"""

PROBABILITY_METRICS = f"""
WITH trapezoids AS (
    SELECT model, (recall - lag(recall) OVER curve) * ("precision" + lag("precision") OVER curve) / 2 AS area
    FROM ({PRECISION_RECALL_POINTS}) WINDOW curve AS (PARTITION BY model ORDER BY point_no))
SELECT model, row_count, roc_auc, pr_auc, brier_score, log_loss
FROM {_metrics_sql(LABELLED_SCORES)} JOIN (SELECT model, sum(area) AS pr_auc FROM trapezoids GROUP BY model) USING (model)"""

METRICS_LONG_FORM = f"""
SELECT model, metric, value
FROM (SELECT * FROM ({CONFUSION_METRICS}) JOIN ({PROBABILITY_METRICS}) USING (model)
      JOIN (SELECT model, max(calibration_error) AS calibration_error FROM ({CALIBRATION_BINS}) GROUP BY model)
          USING (model))
UNPIVOT INCLUDE NULLS (
    value FOR metric IN (accuracy, "precision", recall, f1, roc_auc, pr_auc, brier_score, log_loss,
    calibration_error))"""

LEADERBOARD = f"""
SELECT model, roc_auc, row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model) AS auc_rank, auc_rank = 1 AS is_best,
       if(baseline > 0, 100 * (roc_auc - baseline) / baseline, 0) AS lift_pct,
       if(roc_auc > 0.75, 'GOOD', 'FAIR') AS grade
FROM (SELECT *, max(roc_auc) FILTER (model = 'logistic_regression') OVER () AS baseline FROM {_metrics_sql(LABELLED_SCORES)})"""

MODEL_QUALITY_BY_TARIFF = f"""
SELECT model, tariff, row_count, churn_rate, mean_probability, brier_score, roc_auc
FROM {_metrics_sql(LABELLED_SCORES, 'model, tariff')} WHERE tariff IS NOT NULL"""

MCNEMAR_TEST = f"""
WITH verdicts AS (SELECT model, row_id, (probability >= 0.5)::INT = churn AS is_right FROM {LABELLED_SCORES}),
pairs AS (
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared_rows,
           count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
           count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right,
           (abs(only_a_right - only_b_right) - 1) ** 2 / nullif(only_a_right + only_b_right, 0) AS statistic
    FROM verdicts a JOIN verdicts b ON a.row_id = b.row_id AND a.model < b.model GROUP BY a.model, b.model),
-- Twice the upper tail of the normal density, by Simpson's rule.
tails AS (
    SELECT *, list_sum(list_transform(range(10001), lambda i: if(i IN (0, 10000), 1, 2 + 2 * (i % 2))
                  * exp(-pow(sqrt(statistic) + i / 1000, 2) / 2))) / 3000 * sqrt(2 / pi()) AS tail
    FROM pairs)
SELECT * EXCLUDE (tail), if(tail < 1e-9, 0, coalesce(tail, 1)) AS p_value FROM tails"""

MODEL_DIVERSITY = f"""
WITH said AS (SELECT *, probability > 0.5 AS leaves FROM {VALID_SCORES}),
counts AS (
    SELECT x.model AS model_a, y.model AS model_b, count(*) AS shared_rows,
           count(*) FILTER (x.leaves AND y.leaves) AS a, count(*) FILTER (x.leaves AND NOT y.leaves) AS b,
           count(*) FILTER (y.leaves AND NOT x.leaves) AS c, shared_rows - a - b - c AS d,
           if(min(x.probability) < max(x.probability) AND min(y.probability) < max(y.probability),
              corr(x.probability, y.probability), NULL) AS correlation,
           (SELECT count(DISTINCT model) ** 2 FROM said) AS cells
    FROM said x JOIN said y ON x.row_id = y.row_id AND x.model < y.model GROUP BY x.model, y.model)
SELECT model_a, model_b, shared_rows, (b + c) / shared_rows AS disagreement, correlation,
       coalesce((a * d - b * c) / nullif(a * d + b * c, 0), 0) AS q_statistic,
       2 * sum(disagreement) OVER () / cells AS mean_disagreement,
       2 * coalesce(sum(correlation) OVER (), 0) / cells AS mean_correlation,
       2 * sum(q_statistic) OVER () / cells AS mean_q_statistic
FROM counts"""


def _ensemble_votes_sql(scores: str, group_by: str) -> str:
    return f"""(
    SELECT {group_by}, count(*) AS model_count, avg(probability) AS voting,
           sum(weight * probability) / nullif(sum(weight), 0) AS weighted
    FROM {scores} LEFT JOIN (SELECT model, roc_auc AS weight FROM {_metrics_sql(LABELLED_SCORES)}) USING (model) GROUP BY {group_by})"""


ENSEMBLE_VOTES = f"""
SELECT row_id, model_count, voting AS voting_probability, (round(voting, 9) > 0.5)::INT AS voting_prediction,
       weighted AS weighted_probability, (round(weighted, 9) > 0.5)::INT AS weighted_prediction
FROM {_ensemble_votes_sql(VALID_SCORES, 'row_id')}"""

_MODEL_AND_ENSEMBLE_SCORES = f"""(
    SELECT model, false AS is_ensemble, churn, probability FROM {LABELLED_SCORES}
    UNION ALL
    SELECT model, true, churn, round(vote, 12)
    FROM {_ensemble_votes_sql(LABELLED_SCORES, 'row_id, churn')} UNPIVOT (vote FOR model IN (voting, weighted)))"""

ENSEMBLE_COMPARISON = f"""
SELECT *, auc_rank = min(auc_rank) FILTER (is_ensemble) OVER () AS is_best
FROM (SELECT model, is_ensemble, row_count, accuracy, "precision", recall, f1, roc_auc, log_loss,
             row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model, is_ensemble) AS auc_rank
      FROM {_metrics_sql(_MODEL_AND_ENSEMBLE_SCORES, 'model, is_ensemble')})"""

ACCOUNT_REVENUE_AT_RISK = f"""
WITH lines AS (
    SELECT user_account_id, risk, if(isfinite(user_spendings), 12 * user_spendings, 0) AS yearly
    FROM subscribers JOIN (SELECT row_id, avg(probability) AS risk FROM {VALID_SCORES} GROUP BY row_id) USING (row_id)
    WHERE user_account_id IS NOT NULL)
SELECT user_account_id, count(*) AS line_count, count(*) FILTER (round(risk, 9) > 0.5) AS risky_lines,
       avg(risk) AS mean_risk,
       sum(yearly) AS annual_revenue, sum(yearly * risk) AS revenue_at_risk,
       row_number() OVER (ORDER BY revenue_at_risk DESC, user_account_id) AS risk_rank
FROM lines GROUP BY user_account_id"""
