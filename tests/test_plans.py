"""Shape of the physical plans: no Python in the hot path, limits and pruning where expected."""

from claimlens.plans.build import ClaimsBuild


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_marts(spark, sf001):
    b = ClaimsBuild.from_extracts(spark, sf001, "2011-01-01")
    for df in (b.claims_summary, b.beneficiary_outcomes, b.provider_performance, b.condition_analysis):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_dedup_is_limited_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(ClaimsBuild.from_extracts(spark, sf001).people)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("WindowGroupLimit") >= 2


def test_scans_read_only_needed_columns(spark, sf001):
    b = ClaimsBuild.from_extracts(spark, sf001)
    text = b.claims.select("claim_id", "claim_payment_amount")._jdf.queryExecution().executedPlan().toString()
    assert "hcpcs_cd_1" not in text and "icd9_dgns_cd_1" not in text


def test_condition_mart_unpivots_after_aggregating(spark, sf001):
    b = ClaimsBuild.from_extracts(spark, sf001, "2011-01-01")
    text = plan_text(b.condition_analysis)
    assert "Generate" in text and "Expand" not in text


def test_mart_aggregations_are_code_generated(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        b = ClaimsBuild.from_extracts(spark, sf001, "2011-01-01")
        for df in (b.claims_summary, b.beneficiary_outcomes, b.provider_performance, b.condition_analysis):
            lines = [line for line in plan_text(df).splitlines() if "Aggregate" in line]
            assert lines
            for line in lines:
                assert "ObjectHashAggregate" not in line and "SortAggregate" not in line, line
                assert "*(" in line, line
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
