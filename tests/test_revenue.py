"""Tests for the business impact estimates of a retention programme."""

from __future__ import annotations

from holdfast.operators.revenue import RetentionProgramme, business_impact
from tests.builders import frame


def test_business_impact_uses_custom_retention_programme(spark):
    df = frame(spark, spend=[10.0, 30.0], plan=["a", None], churn=[1, 0])
    programme = RetentionProgramme(improvement=0.5, setup_cost=80, yearly_upkeep=20)
    overall = (
        business_impact(df, "spend", "plan", programme).filter("scope = 'all'").first()
    )
    assert overall[2:] == (2, 0.5, 20, 480, 240, 0.5, 120, 100, 10, 420)


def test_business_impact_returns_overall_row_without_labelled_customers(spark):
    (overall,) = business_impact(
        frame(spark, spend=[10.0], plan=["a"], churn=[2]), "spend", "plan"
    ).collect()
    assert overall[:5] == ("all", "all", 0, None, None)
