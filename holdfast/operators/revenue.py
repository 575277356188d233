"""Revenue impact of churn and the ROI of a retention programme."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from holdfast.functions.sql import finite_or_null, literal, aliased_columns, quote
from holdfast.operators.columns import KEY, LABEL, filter_labelled
from holdfast.operators.ordering import with_rank


@dataclass(frozen=True)
class RetentionProgramme:
    """Retention programme assumptions: the fraction of churners retained, setup cost and annual running cost."""

    improvement: float = 0.3
    setup_cost: float = 50_000.0
    yearly_upkeep: float = 10_000.0


def business_impact(
    df: DataFrame,
    value_col: str,
    by: str,
    programme: RetentionProgramme = RetentionProgramme(),
    label: str = LABEL,
) -> DataFrame:
    """Compute annual revenue lost to churn and the programme's ROI, overall and per non-null value of ``by``.

    ``value_col`` holds each customer's monthly value. The observed churn rate is applied once to annual
    revenue, without compounding. ROI is one year's savings minus running cost, divided by the
    first-year cost; only the five-year figure subtracts the setup cost.
    """
    improvement = literal(float(programme.improvement))
    annual_cost = literal(float(programme.yearly_upkeep))
    first_year_cost = literal(float(programme.setup_cost + programme.yearly_upkeep))
    # A rollup of empty input has no grand total, so add a placeholder row that does not affect the aggregates.
    placeholder_df = df.sparkSession.sql("SELECT string(NULL) AS segment")
    return (
        filter_labelled(df, label)
        .selectExpr(
            f"string({quote(by)}) AS segment",
            f"{quote(label)} AS label",
            f"{finite_or_null(quote(value_col))} AS value",
        )
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("segment")
        .agg(
            *aliased_columns(
                is_total="grouping(segment) = 1",
                customers="count(label)",
                churned="count_if(label = 1)",
                monthly_value="avg(value)",
            )
        )
        .filter("is_total OR segment IS NOT NULL")
        .selectExpr(
            f"if(is_total, 'all', {literal(by)}) AS scope",
            "if(is_total, 'all', segment) AS segment",
            "customers",
            "try_divide(churned, customers) AS churn_rate",
            "monthly_value",
            "12 * monthly_value * customers AS annual_revenue",
            "annual_revenue * churn_rate AS annual_loss",
            f"{improvement} * churned AS customers_saved",
            f"{improvement} * annual_loss AS annual_savings",
            f"try_divide(100 * (annual_savings - {annual_cost}), {first_year_cost}) AS roi_pct",
            f"try_divide(12 * {first_year_cost}, annual_savings) AS payback_months",
            f"5 * annual_savings - ({first_year_cost} + 4 * {annual_cost}) AS five_year_net",
        )
    )


def revenue_at_risk(
    customers: DataFrame, scores: DataFrame, account_col: str, value_col: str
) -> DataFrame:
    """Rank accounts by the annual value of their lines, weighting each line by its mean churn score.

    The join key is unique per line and accounts are aggregated map-side, so an account with a large
    share of all lines does not cause skew.
    """
    mean_scores = scores.groupBy(KEY).agg(*aliased_columns(risk="avg(probability)"))
    lines = customers.filter(f"{quote(account_col)} IS NOT NULL").selectExpr(
        KEY,
        quote(account_col),
        f"12 * coalesce({finite_or_null(quote(value_col))}, 0D) AS yearly_value",
    )
    accounts = (
        lines.join(mean_scores, KEY)
        .groupBy(quote(account_col))
        .agg(
            *aliased_columns(
                line_count="count(*)",
                risky_lines="count_if(round(risk, 9) > 0.5D)",
                mean_risk="avg(risk)",
                annual_revenue="sum(yearly_value)",
                revenue_at_risk="sum(yearly_value * risk)",
            )
        )
    )
    return with_rank(
        accounts, "risk_rank", [desc("revenue_at_risk"), quote(account_col)]
    )
