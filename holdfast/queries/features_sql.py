"""DuckDB reference SQL for the ``features`` queries that involve no search or randomness."""

from holdfast.queries.inputs_sql import (
    MEASURES_LONG,
    LABELLED_MEASURES_LONG,
    median_filled,
)


def _mode_imputation_sql(column: str) -> str:
    values_sql = (
        f"SELECT {column} FROM subscribers WHERE {column} IS NOT NULL GROUP BY 1"
    )
    return f"coalesce({column}, ({values_sql} ORDER BY count(*) DESC, 1 LIMIT 1)) AS {column}"


IMPUTE_MISSING = f"""
SELECT row_id, {_mode_imputation_sql('tariff')}, {_mode_imputation_sql('sales_area')}, {_mode_imputation_sql('auto_reload')}, measures, churn
FROM subscribers
JOIN (SELECT row_id, list(value ORDER BY feature) AS measures FROM {median_filled(MEASURES_LONG)} GROUP BY row_id)
    USING (row_id)"""


def _scaling_sql(offset_sql: str, scale_sql: str) -> str:
    return f"""
SELECT row_id, list((value - origin) / unit ORDER BY feature) AS measures, churn
FROM {MEASURES_LONG}
JOIN (SELECT feature, {offset_sql} AS origin, if(min(value) < max(value), {scale_sql}, 1) AS unit
      FROM {LABELLED_MEASURES_LONG} GROUP BY feature) USING (feature)
GROUP BY row_id, churn"""


SCALE_STANDARD = _scaling_sql("avg(value)", "stddev_pop(value)")
SCALE_MINMAX = _scaling_sql("min(value)", "max(value) - min(value)")

ANOVA_FEATURE_SELECTION = f"""
WITH classes AS (
    SELECT feature, count(*) AS n, avg(value) AS mean, var_pop(value) * n AS squares, min(value) < max(value) AS varies,
           sum(sum(value)) OVER (PARTITION BY feature) / sum(count(*)) OVER (PARTITION BY feature) AS grand_mean
    FROM {median_filled(LABELLED_MEASURES_LONG)} GROUP BY feature, churn)
SELECT feature,
       if(count(*) = 2 AND bool_or(varies), sum(n * (mean - grand_mean) ** 2) / (sum(squares) / (sum(n) - 2)), NULL)
           AS f_score,
       row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature) AS f_rank, f_rank <= 40 AS selected
FROM classes GROUP BY feature"""
