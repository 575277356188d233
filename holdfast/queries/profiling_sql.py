"""DuckDB SQL reference queries for the results of ``profiling``."""

from holdfast.queries.inputs_sql import (
    MEASURES_LONG,
    FEED_LABEL,
    LABELLED_SUBSCRIBERS,
    LABELLED_MEASURES_LONG,
    median_filled,
    pearson_sql,
)

_COLUMN_KIND = """CASE WHEN column_type LIKE '%INT%' THEN 'integer' WHEN column_type = 'DOUBLE' THEN 'float'
    WHEN column_type = 'VARCHAR' THEN 'text' WHEN column_type = 'BOOLEAN' THEN 'boolean' ELSE 'timestamp' END"""

_COLUMN_STATS = f"""(
    SELECT column_name, {_COLUMN_KIND} AS kind, count(*) AS n,
           count(*) FILTER (text IS NULL OR column_type = 'DOUBLE' AND NOT isfinite(try_cast(text AS DOUBLE)))
               AS missing,
           count(DISTINCT text) + max((text IS NULL)::INT) AS different
    FROM (SELECT COLUMNS(*)::VARCHAR FROM subscribers) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE subscribers) USING (column_name)
    GROUP BY column_name, column_type)"""

TABLE_PROFILE = f"""
SELECT max(n) AS row_count, count(*) AS column_count,
       count(*) FILTER (kind = 'integer') AS integer_columns, count(*) FILTER (kind = 'float') AS float_columns,
       count(*) FILTER (kind = 'text') AS text_columns, count(*) FILTER (kind = 'boolean') AS boolean_columns,
       count(*) FILTER (kind = 'timestamp') AS timestamp_columns,
       sum(missing)::BIGINT AS missing_values, count(*) FILTER (missing > 0) AS columns_with_missing
FROM {_COLUMN_STATS}"""

COLUMN_ROLES = f"""
SELECT column_name, kind,
       CASE WHEN column_name = 'row_id' THEN 'key' WHEN column_name = 'churn' THEN 'label'
            WHEN regexp_matches(column_name, 'id|customer|account|record|number|uuid|guid', 'i') THEN 'id_name'
            WHEN regexp_matches(column_name, 'date|time|created|modified|timestamp', 'i') THEN 'date_name'
            WHEN kind = 'integer' AND different > 0.95 * n THEN 'near_unique' ELSE 'feature' END AS role,
       missing AS missing_count, 100e0 * missing / n AS missing_pct,
       if(kind = 'integer', different, NULL) AS distinct_count
FROM {_COLUMN_STATS}"""

_SENTINEL_CANDIDATES = f"""(
    SELECT feature, value, count(*) AS copies, value IN (-999, -99, -9, -1, 9, 99, 999, 9999) AS is_code,
           row_number() OVER (PARTITION BY feature ORDER BY copies, is_code DESC, value) AS rarity_rank,
           count(*) OVER (PARTITION BY feature) AS different,
           CASE WHEN is_code THEN 'code' WHEN abs(value) > 1e6 THEN 'huge'
                WHEN value = min(value) OVER (PARTITION BY feature) THEN 'minimum'
                WHEN value = max(value) OVER (PARTITION BY feature) THEN 'maximum' END AS reason
    FROM {MEASURES_LONG} WHERE value IS NOT NULL GROUP BY feature, value
    QUALIFY rarity_rank <= 3 AND reason IS NOT NULL)"""

QUALITY_REPORT = f"""
SELECT *, 100e0 * row_count / (SELECT count(*) FROM subscribers) AS percentage
FROM (SELECT column_name, 0 AS rarity_rank, 'Null Values' AS issue_type, NULL::DOUBLE AS suspect_value,
             NULL::VARCHAR AS reason, missing AS row_count
      FROM {_COLUMN_STATS}
      UNION ALL
      SELECT feature, rarity_rank, 'Possible Null Placeholder', value, reason, copies FROM {_SENTINEL_CANDIDATES})"""


def _iqr_fences_sql(long_table: str) -> str:
    return f"""(
    WITH given AS MATERIALIZED {long_table},
    sorted AS (SELECT feature, list(value ORDER BY value NULLS LAST) AS items, count(value) AS n FROM given
               GROUP BY feature)
    SELECT *, q1 - 1.5e0 * (q3 - q1) AS lower_fence, q3 + 1.5e0 * (q3 - q1) AS upper_fence
    FROM given JOIN (SELECT feature, items[floor((n - 1) * 0.25 + 1.5)::INT] AS q1,
                            items[floor((n - 1) * 0.75 + 1.5)::INT] AS q3 FROM sorted) USING (feature))"""


_OUTLIER_COUNTS = "count(*) FILTER (value < lower_fence) AS below_count, count(*) FILTER (value > upper_fence) AS above_count"

OUTLIER_PROFILE = f"""
SELECT feature, count(value) AS value_count, q1, q3, lower_fence, upper_fence, {_OUTLIER_COUNTS}
FROM {_iqr_fences_sql(MEASURES_LONG)} GROUP BY ALL"""

_MEASURES_WITHOUT_SENTINELS = f"""(
    SELECT row_id, feature, if(different > 3, NULL, value) AS value
    FROM {MEASURES_LONG} LEFT JOIN {_SENTINEL_CANDIDATES} USING (feature, value)
    WHERE NOT regexp_matches(feature, 'id|customer|account|record|number|date|time|created|modified'))"""

CAPPED_VALUES = f"SELECT feature, {_OUTLIER_COUNTS} FROM {_iqr_fences_sql(median_filled(_MEASURES_WITHOUT_SENTINELS))} WHERE q1 < q3 GROUP BY feature"

CLEANED_MEASURES = f"""
SELECT row_id, list(if(q1 < q3, least(greatest(value, lower_fence), upper_fence), value) ORDER BY feature) AS measures
FROM {_iqr_fences_sql(median_filled(_MEASURES_WITHOUT_SENTINELS))} GROUP BY row_id"""

NUMERIC_SUMMARY = f"""
SELECT feature, count(value) AS value_count, count(*) - count(value) AS missing_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std,
       if(min_value < max_value, avg(gap ** 3) / avg(gap ** 2) ** 1.5, NULL) AS skewness,
       if(min_value < max_value, avg(gap ** 4) / avg(gap ** 2) ** 2 - 3, NULL) AS kurtosis
FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature) AS gap FROM {MEASURES_LONG}) GROUP BY feature"""

FEATURE_HISTOGRAMS = f"""
WITH present AS (SELECT * FROM {MEASURES_LONG} WHERE value IS NOT NULL),
ranges AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM present GROUP BY feature),
bins AS (SELECT *, unnest(range(if(lo < hi, 50, 1))) AS bin FROM ranges),
placed AS (SELECT feature, value, if(lo < hi, least(floor(50 * (value - lo) / (hi - lo)), 49), 0)::BIGINT AS bin
           FROM present JOIN ranges USING (feature))
SELECT feature, bin, lo + bin * (hi - lo) / 50 AS lower_edge,
       if(bin = 49, hi, lo + (bin + 1) * (hi - lo) / 50) AS upper_edge, count(value) AS row_count
FROM bins LEFT JOIN placed USING (feature, bin) GROUP BY feature, bin, lo, hi"""

BOX_SUMMARY = f"""
WITH boxes AS (
    SELECT feature, value, quantile_cont(value, 0.25e0) OVER measure AS q1, median(value) OVER measure AS median,
           quantile_cont(value, 0.75e0) OVER measure AS q3,
           value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM {MEASURES_LONG} WHERE value IS NOT NULL WINDOW measure AS (PARTITION BY feature))
SELECT feature, count(*) AS value_count, q1, median, q3, min(value) FILTER (inside) AS lower_whisker,
       max(value) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outlier_count
FROM boxes GROUP BY ALL"""


def _class_balance_sql(table: str) -> str:
    return f"""
SELECT churn, if(churn = 1, 'Churn', 'No Churn') AS class_name, n AS row_count,
       100e0 * n / sum(n) OVER () AS percentage,
       sum(n * churn) OVER () / sum(n) OVER () AS churn_rate,
       if(count(*) OVER () = 2, max(n) OVER () / min(n) OVER (), NULL) AS imbalance_ratio,
       ((SELECT count(*) FROM {table}) - sum(n) OVER ())::BIGINT AS unlabelled_rows
FROM (SELECT churn, count(*) AS n FROM {table} WHERE churn IN (0, 1) GROUP BY churn)"""


CLASS_BALANCE = _class_balance_sql("subscribers")
FEED_CLASS_BALANCE = _class_balance_sql(
    f"(SELECT DISTINCT delivery_id, {FEED_LABEL} AS churn FROM snapshot_feed)"
)

CHURN_BY_CATEGORY = f"""
SELECT feature, category, count(*) AS row_count, sum(churn)::BIGINT AS churned, churned / row_count AS churn_rate,
       row_number() OVER (PARTITION BY feature ORDER BY churn_rate DESC, category) AS rate_rank
FROM (SELECT churn, tariff, sales_area, auto_reload::VARCHAR AS auto_reload FROM {LABELLED_SUBSCRIBERS})
UNPIVOT (category FOR feature IN (tariff, sales_area, auto_reload))
GROUP BY feature, category"""

CHURN_BY_QUANTILE = f"""
WITH present AS (SELECT * FROM {LABELLED_MEASURES_LONG} WHERE value IS NOT NULL),
sorted AS (SELECT feature, list(value ORDER BY value) AS items FROM present GROUP BY feature),
steps AS (SELECT *, unnest(range(bin_count + 1)) * (len(items) - 1) AS scaled
          FROM (SELECT *, unnest([4, 5]) AS bin_count FROM sorted)),
quantiles AS (SELECT feature, bin_count, items[scaled // bin_count + 1] AS low,
                     low + (coalesce(items[scaled // bin_count + 2], low) - low) * (scaled % bin_count / bin_count)
                         AS edge
              FROM steps),
binnings AS (SELECT feature, bin_count, list_sort(list(DISTINCT edge)) AS edges FROM quantiles GROUP BY ALL),
placed AS (SELECT *, len(list_filter(edges[2:-2], lambda edge: edge < value)) AS bin FROM present JOIN binnings
           USING (feature))
SELECT feature, bin_count, bin, edges[bin + 1] AS lower_edge, coalesce(edges[bin + 2], edges[1]) AS upper_edge,
       count(*) AS row_count, avg(churn) AS churn_rate
FROM placed GROUP BY ALL"""

CHURN_CORRELATIONS = f"""
SELECT *, row_number() OVER (ORDER BY abs(correlation) DESC, feature) AS correlation_rank
FROM (SELECT feature, count(*) AS row_count, {pearson_sql('value', 'churn')} AS correlation
      FROM {LABELLED_MEASURES_LONG} WHERE value IS NOT NULL GROUP BY feature)
WHERE correlation IS NOT NULL"""

_TOP_FEATURE_CTES = f"""
present AS (SELECT * FROM {LABELLED_MEASURES_LONG} WHERE value IS NOT NULL
            AND feature IN (SELECT feature FROM ({CHURN_CORRELATIONS}) WHERE correlation_rank <= 8)),
classes AS (SELECT feature, churn, count(*) AS n, min(value) AS lo, max(value) AS hi,
                   stddev_samp(value) * n ** (-0.2) AS h,
                   quantile_cont(value, 0.75e0) - quantile_cont(value, 0.25e0) AS r
            FROM present GROUP BY feature, churn)"""

CLASS_HISTOGRAMS = f"""
WITH {_TOP_FEATURE_CTES},
layouts AS (SELECT feature, churn, n, if(lo = hi, lo - 0.5, lo) AS low, if(lo = hi, 1, hi - lo) AS span,
                   if(lo = hi, 1, greatest(ceil(log2(n) + 1),
                                           if(r > 0, ceil((hi - lo) * cbrt(n) / (2 * r)), 0)))::BIGINT AS k
            FROM classes),
placed AS (SELECT *, least(floor(k * (value - low) / span), k - 1)::BIGINT AS bin FROM present JOIN layouts
           USING (feature, churn))
SELECT feature, churn, bin, k AS bin_count, low + bin * span / k AS lower_edge,
       low + (bin + 1) * span / k AS upper_edge,
       count(*) AS row_count, count(*) / (n * span / k) AS density
FROM placed GROUP BY feature, churn, bin, k, low, span, n"""

CLASS_DENSITY = f"""
WITH {_TOP_FEATURE_CTES},
grid AS (SELECT *, lo - 3 * h + point_no * (hi - lo + 6 * h) / 199 AS x
         FROM (SELECT *, unnest(range(200)) AS point_no FROM classes WHERE lo < hi)),
curves AS (SELECT feature, churn, point_no, h AS bandwidth, x,
                  avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
           FROM grid JOIN present USING (feature, churn) GROUP BY feature, churn, point_no, h, x)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves"""

BUSINESS_IMPACT = f"""
SELECT scope, segment, count(*) AS customers, avg(churn) AS churn_rate,
       avg(user_spendings) FILTER (isfinite(user_spendings)) AS monthly_value,
       12 * monthly_value * customers AS annual_revenue, annual_revenue * churn_rate AS annual_loss,
       0.3e0 * sum(churn) AS customers_saved, 0.3 * annual_loss AS annual_savings,
       100 * (annual_savings - 10000) / 60000 AS roi_pct, 12 * 60000 / nullif(annual_savings, 0) AS payback_months,
       5 * annual_savings - 100000 AS five_year_net
FROM (SELECT unnest(['all', 'tariff']) AS scope, unnest(['all', tariff]) AS segment, churn, user_spendings
      FROM {LABELLED_SUBSCRIBERS})
WHERE segment IS NOT NULL GROUP BY scope, segment"""


def _column_pairs_sql(long_table: str) -> str:
    return f"""(
    WITH given AS MATERIALIZED {long_table}
    SELECT a.feature AS feature_a, b.feature AS feature_b, if(b.value IS NULL, NULL, a.value) AS x,
           if(a.value IS NULL, NULL, b.value) AS y
    FROM given a JOIN given b ON a.row_id = b.row_id AND a.feature < b.feature)"""


def _union_churn_sql(long_table: str, label_table: str) -> str:
    return f"(SELECT row_id, feature, value FROM {long_table} UNION ALL SELECT row_id, 'churn', churn FROM {label_table})"


_IMPUTED_MEASURES = _union_churn_sql(
    median_filled(LABELLED_MEASURES_LONG), LABELLED_SUBSCRIBERS
)
_RANKS = f"""(
    SELECT row_id, feature,
           rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2
               AS value
    FROM {_IMPUTED_MEASURES})"""

PEARSON_MATRIX = f"""
SELECT feature_a, feature_b, count(x) AS pair_count, {pearson_sql('x', 'y')} AS correlation
FROM {_column_pairs_sql(_union_churn_sql(MEASURES_LONG, 'subscribers'))} GROUP BY feature_a, feature_b"""

SPEARMAN_MATRIX = f"""
SELECT feature_a, feature_b, {pearson_sql('x', 'y')} AS correlation FROM {_column_pairs_sql(_RANKS)}
GROUP BY feature_a, feature_b"""

_ACCOUNT_MEASURES = f"(SELECT * FROM {_IMPUTED_MEASURES} WHERE feature = 'churn' OR starts_with(feature, 'user_'))"

KENDALL_MATRIX = f"""
WITH points AS MATERIALIZED (SELECT *, count(*) AS w FROM {_column_pairs_sql(_ACCOUNT_MEASURES)} GROUP BY ALL)
SELECT feature_a, feature_b, sum(if(p.x < q.x AND p.y < q.y, p.w * q.w, 0))::BIGINT AS concordant,
       sum(if(p.x < q.x AND p.y > q.y, p.w * q.w, 0))::BIGINT AS discordant,
       (concordant - discordant) / sqrt(sum(p.w * q.w) FILTER (p.x < q.x) * sum(p.w * q.w) FILTER (p.y < q.y))
           AS correlation
FROM points p JOIN points q USING (feature_a, feature_b) GROUP BY feature_a, feature_b"""
