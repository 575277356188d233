"""DuckDB reference SQL for the ``explanations`` queries that compute no Shapley values or permutation importance."""

from holdfast.queries.inputs_sql import MEASURES_LONG, pearson_sql

HEURISTIC_CONTRIBUTIONS = f"""
WITH importances AS (
    SELECT model, feature, sum(gain) / sum(sum(gain)) OVER () AS importance
    FROM tree_nodes WHERE model = 'boost_v2' AND NOT is_leaf GROUP BY model, feature
    UNION ALL
    SELECT model, feature, abs(coefficient) FROM linear_terms WHERE model = 'linear_v2'),
main AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY importance DESC, feature) AS feature_rank
         FROM importances QUALIFY feature_rank <= 5)
SELECT model, row_id, feature, feature_rank, value AS feature_value,
       CASE WHEN model = 'boost_v2' THEN if(value > avg(value) OVER (PARTITION BY model, feature), importance,
       -importance)
            WHEN value IS NULL THEN 0
            ELSE coefficient * (least(greatest(value, low_cap), high_cap) - center) / spread END AS contribution
FROM main JOIN {MEASURES_LONG} USING (feature) LEFT JOIN linear_terms USING (model, feature)"""

_EXPLANATION_CTES = """
samples AS (SELECT DISTINCT ON (sample_id) * FROM explanation_log),
listed AS (SELECT sample_id, unnest(feature_contributions) AS entry,
                  generate_subscripts(feature_contributions, 1) AS place
           FROM samples),
entries AS MATERIALIZED (
    SELECT *, entry.feature AS feature, if(isfinite(entry.value), entry.value, NULL) AS value,
           entry.contribution AS contribution
    FROM listed WHERE entry.feature IS NOT NULL AND isfinite(entry.contribution)
    QUALIFY row_number() OVER (PARTITION BY sample_id, entry.feature ORDER BY place) = 1)"""

_ORDER_BY_ABS_CONTRIBUTION = "ORDER BY abs(contribution) DESC, place"

ATTRIBUTION_SUMMARY = f"""
WITH {_EXPLANATION_CTES}
SELECT feature, row_number() OVER (ORDER BY round(avg(abs(contribution)), 12) DESC, feature) AS feature_rank,
       count(*) AS sample_count, avg(abs(contribution)) AS mean_abs_contribution, min(contribution) AS min_contribution,
       max(contribution) AS max_contribution, count(*) FILTER (contribution > 0) AS raising_count
FROM entries GROUP BY feature QUALIFY feature_rank <= 20"""

ATTRIBUTION_DEPENDENCE = f"""
WITH {_EXPLANATION_CTES},
own AS (
    SELECT feature, sample_id, value AS feature_value, contribution,
           (row_number() OVER (PARTITION BY feature ORDER BY value, sample_id) - 1)
               // greatest(1, least(50, count(*) OVER (PARTITION BY feature) // 10)) AS chunk
    FROM entries WHERE value IS NOT NULL
     AND feature IN (SELECT feature FROM entries GROUP BY feature
                     ORDER BY avg(abs(contribution)) DESC, feature LIMIT 10)),
beside AS (SELECT sample_id, feature AS partner, value AS partner_value FROM entries),
chunks AS (
    SELECT feature, partner, coalesce(abs({pearson_sql('coalesce(partner_value, 0)', 'contribution')}), 0) AS size
    FROM own JOIN (SELECT DISTINCT partner FROM beside) ON partner <> feature LEFT JOIN beside
        USING (sample_id, partner)
    GROUP BY feature, partner, chunk),
partners AS (SELECT feature, partner FROM chunks GROUP BY feature, partner
             QUALIFY row_number() OVER (PARTITION BY feature ORDER BY round(sum(size), 9) DESC, partner) = 1)
SELECT feature, sample_id, feature_value, contribution, partner, partner_value
FROM own LEFT JOIN partners USING (feature) LEFT JOIN beside USING (sample_id, partner)"""

EXPLANATION_REPORT = f"""
WITH {_EXPLANATION_CTES}
SELECT sample_id, prediction AS probability, (prediction >= 0.5)::INT AS predicted_class,
       if(actual IN (0, 1), actual, NULL)::INT AS actual_class, predicted_class = actual_class AS correct,
       coalesce(list(entry {_ORDER_BY_ABS_CONTRIBUTION}) FILTER (place > 0), [])[:10] AS top_features,
       coalesce(list(entry {_ORDER_BY_ABS_CONTRIBUTION}) FILTER (contribution > 0), [])[:5] AS top_positive,
       coalesce(list(entry {_ORDER_BY_ABS_CONTRIBUTION}) FILTER (contribution < 0), [])[:5] AS top_negative
FROM samples LEFT JOIN entries USING (sample_id) WHERE prediction BETWEEN 0 AND 1
GROUP BY sample_id, prediction, actual"""

DECISION_PATHS = f"""
WITH {_EXPLANATION_CTES}
SELECT sample_id, row_number() OVER rising AS step_no, feature, contribution,
       if(isfinite(base_value), round(base_value + sum(contribution) OVER rising, 9), NULL) AS running_value
FROM samples JOIN entries USING (sample_id)
WINDOW rising AS (PARTITION BY sample_id ORDER BY abs(contribution), place)"""

RISK_RANKING = f"""
WITH {_EXPLANATION_CTES}
SELECT sample_id, row_number() OVER (ORDER BY prediction DESC, sample_id) AS risk_rank, user_account_id,
       prediction AS probability, if(prediction >= 0.5, 'Likely to Churn', 'Likely to Stay') AS verdict,
       coalesce(list(struct_pack(feature, contribution,
       impact := if(contribution > 0, 'Increases Risk', 'Decreases Risk'))
                     {_ORDER_BY_ABS_CONTRIBUTION}) FILTER (place > 0), [])[:10] AS factors
FROM samples LEFT JOIN entries USING (sample_id) LEFT JOIN subscribers ON row_id = sample_id
WHERE prediction BETWEEN 0 AND 1 GROUP BY sample_id, prediction, user_account_id"""
