"""DuckDB SQL reference queries for the results of ``training`` that need no model fitting."""

from holdfast.queries.inputs_sql import (
    MEASURES_LONG,
    LABELLED_MEASURES_LONG,
    median_filled,
    saved_model_scores_sql,
)

SCORE_SAVED_MODELS = f"""
SELECT *, (probability > 0.5)::INT AS prediction FROM {saved_model_scores_sql(MEASURES_LONG, 'row_id', 'saved_models')}"""

KNN_CLASSIFY = f"""
WITH fitted AS (SELECT feature, median(value) AS fill, avg(value) AS mean, stddev_pop(value) AS deviation
                FROM {median_filled(LABELLED_MEASURES_LONG)} GROUP BY feature HAVING min(value) < max(value)),
points AS MATERIALIZED (
    SELECT row_id, churn, list((coalesce(value, fill) - mean) / deviation ORDER BY feature) AS point
    FROM {MEASURES_LONG} JOIN fitted USING (feature) GROUP BY row_id, churn),
nearest AS (
    SELECT query.row_id, known.churn, list_distance(query.point, known.point) AS distance
    FROM points query JOIN points known ON (query.churn IN (0, 1)) IS NOT TRUE AND known.churn IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY query.row_id ORDER BY distance, known.row_id) <= 5)
SELECT row_id, coalesce(avg(churn) FILTER (distance = 0), sum(churn / distance) / sum(1 / distance)) AS probability,
       (probability > 0.5)::INT AS prediction, min(distance) AS nearest_distance
FROM nearest GROUP BY row_id"""
