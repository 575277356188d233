"""DuckDB SQL reference queries for the final results of ``streams``."""

from holdfast.queries.evaluation_sql import CONFUSION_COUNTS, LABELLED_SCORES
from holdfast.queries.inputs_sql import (
    FEED_LABEL,
    LABELLED_MEASURES_LONG,
    unpivot_measures_sql,
    median_filled,
    saved_model_scores_sql,
)

_DEDUPLICATED_DELIVERIES = "(SELECT DISTINCT ON (delivery_id) * FROM snapshot_feed)"
_DELIVERY_MEASURES_LONG = unpivot_measures_sql(
    _DEDUPLICATED_DELIVERIES, "delivery_id, row_id"
)
_LATEST_MODEL = "(SELECT * FROM saved_models ORDER BY saved_at DESC, model LIMIT 1)"

STREAM_SCORING = f"""
SELECT delivery_id, row_id, created_at, model, probability, (probability > 0.5)::INT AS prediction
FROM {saved_model_scores_sql(_DELIVERY_MEASURES_LONG, 'delivery_id', _LATEST_MODEL)} JOIN {_DEDUPLICATED_DELIVERIES} USING (delivery_id)"""

STREAM_FEATURE_SCALING = f"""
SELECT delivery_id, row_id, count(*) - count(value) AS filled_count,
       list((coalesce(value, fill) - mean) / deviation ORDER BY feature) AS measures
FROM {_DELIVERY_MEASURES_LONG}
JOIN (SELECT feature, median(value) AS fill, avg(value) AS mean,
             if(min(value) < max(value), stddev_pop(value), 1) AS deviation
      FROM {median_filled(LABELLED_MEASURES_LONG)} GROUP BY feature) USING (feature)
GROUP BY delivery_id, row_id"""

STREAM_CHURN_BY_TARIFF = f"""
SELECT tariff, count(*) AS row_count, sum(has_left)::BIGINT AS churned, avg(has_left) AS churn_rate
FROM (SELECT tariff, {FEED_LABEL} AS has_left FROM snapshot_feed
      QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY created_at DESC NULLS LAST, delivery_id DESC) = 1)
WHERE tariff IS NOT NULL AND has_left IS NOT NULL GROUP BY tariff"""

STREAM_MODEL_METRICS = f"""
SELECT model, make_timestamp(epoch_us(scored_at))::DATE AS scored_on, {CONFUSION_COUNTS},
       (tp + tn) / count(*) AS accuracy, avg((probability - churn) ** 2) AS brier_score
FROM {LABELLED_SCORES} GROUP BY model, scored_on"""
