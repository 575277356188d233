"""DuckDB SQL reference queries for the deterministic results of ``runs`` that need no model fitting."""

from holdfast.queries.profiling_sql import (
    CHURN_BY_CATEGORY,
    CHURN_BY_QUANTILE,
    CHURN_CORRELATIONS,
)

CHURN_FACTOR_RUN = f"""
WITH shortlist AS (SELECT * FROM ({CHURN_CORRELATIONS}) WHERE correlation_rank <= 8)
SELECT 'correlation' AS section, feature, correlation_rank::VARCHAR AS bucket, row_count, correlation AS figure
FROM shortlist
UNION ALL
SELECT 'category', feature, category, row_count, churn_rate FROM ({CHURN_BY_CATEGORY}) WHERE feature <> 'auto_reload'
UNION ALL
SELECT 'tenure', feature, bin::VARCHAR, row_count, churn_rate FROM ({CHURN_BY_QUANTILE})
WHERE bin_count = 5 AND feature = (
    SELECT arg_min(feature, correlation_rank) FROM shortlist
    WHERE regexp_matches(feature, 'tenure|month|day|year|time'))"""
