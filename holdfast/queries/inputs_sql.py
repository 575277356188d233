"""DuckDB SQL subqueries and expressions shared by the other ``_sql`` modules."""

from holdfast.sources.schemas import MEASURES

MEASURE_LIST = f"[{', '.join(MEASURES)}]"

LABELLED_SUBSCRIBERS = "(SELECT * FROM subscribers WHERE churn IN (0, 1))"

FEED_LABEL = "(churn IN ('1', 'yes', 'true', 'Yes', 'True'))::INT"


def unpivot_measures_sql(table: str, id_columns: str = "row_id, churn") -> str:
    """Return SQL that unpivots the measures to long format, with null for missing or non-finite values."""
    return f"""(
    SELECT {id_columns}, feature, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM (SELECT {id_columns}, {', '.join(MEASURES)} FROM {table})
    UNPIVOT INCLUDE NULLS (raw FOR feature IN ({', '.join(MEASURES)})))"""


def median_filled(long_table: str) -> str:
    """Return SQL that imputes missing values in ``long_table`` with each measure's median."""
    return f"(SELECT * REPLACE (coalesce(value, median(value) OVER (PARTITION BY feature)) AS value) FROM {long_table})"


def pearson_sql(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, which is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def saved_model_scores_sql(long_table: str, key: str, models: str) -> str:
    """Return SQL that computes ``(model, key, probability)`` for the selected rows of ``saved_models``."""
    return f"""(
    WITH RECURSIVE inputs AS MATERIALIZED {long_table},
    walk AS (
        SELECT model, tree_no, {key}, node_no
        FROM tree_nodes JOIN {models} USING (model), (SELECT DISTINCT {key} FROM inputs)
        WHERE node_no = 0
        UNION ALL
        SELECT model, tree_no, {key}, if(coalesce(value <= threshold, missing_left), left_no, right_no)
        FROM walk JOIN tree_nodes USING (model, tree_no, node_no) JOIN inputs USING ({key}, feature)),
    parts AS (
        SELECT model, {key}, leaf_value AS part FROM walk JOIN tree_nodes USING (model, tree_no, node_no) WHERE is_leaf
        UNION ALL
        SELECT model, {key},
               if(value IS NULL, 0, coefficient * (least(greatest(value, low_cap), high_cap) - center) / spread)
        FROM linear_terms JOIN inputs USING (feature))
    SELECT model, {key}, if(model_family = 'forest', avg(part), 1 / (1 + exp(-intercept - sum(part)))) AS probability
    FROM parts JOIN {models} USING (model)
    GROUP BY model, {key}, model_family, intercept)"""


MEASURES_LONG = unpivot_measures_sql("subscribers")
LABELLED_MEASURES_LONG = unpivot_measures_sql(LABELLED_SUBSCRIBERS)
