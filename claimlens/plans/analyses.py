"""Analyses over the built datasets: condition costs, risk tiers, segments,
providers, calendars, code frequencies, readmissions and rankings."""

from __future__ import annotations

from functools import reduce
from operator import or_

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.domain import (
    CONDITIONS_REPORT_ORDER,
    DIAGNOSIS_SLOTS,
    HCPCS_SLOTS,
    INPATIENT,
    OUTPATIENT,
    PROCEDURE_SLOTS,
)
from claimlens.functions import mean, rate_half_up
from claimlens.operators import explode_rows
from claimlens.operators.reshape import attach_single_row
from claimlens.operators.ranking import with_global_position
from claimlens.plans.marts import condition_side_aggregates, _side_mean

TOTAL = "decimal(38,2)"


# ---- chronic conditions -----------------------------------------------------------------------

def condition_cost_impact(people: DataFrame) -> DataFrame:
    """Prevalence, cost difference and stay difference per condition over all people."""
    agg = condition_side_aggregates(people, ())
    rows = []
    for c in CONDITIONS_REPORT_ORDER:
        w_pay, wo_pay = _side_mean(c.stem, "w", "pay"), _side_mean(c.stem, "wo", "pay")
        w_los, wo_los = _side_mean(c.stem, "w", "los"), _side_mean(c.stem, "wo", "los")
        rows.append({
            "condition_name": F.lit(c.label),
            "people_with_condition": F.col(f"{c.stem}_w_n"),
            "prevalence_pct": rate_half_up(F.col(f"{c.stem}_w_n"), F.col("n"), 100),
            "avg_payments_with_condition": w_pay,
            "avg_payments_without_condition": wo_pay,
            "cost_impact": w_pay - wo_pay,
            "avg_los_with_condition": w_los,
            "avg_los_without_condition": wo_los,
            "los_impact": w_los - wo_los,
        })
    return explode_rows(agg, [], rows)


def condition_cost_drivers(impact: DataFrame) -> DataFrame:
    """Competition ranks of the 11 conditions by prevalence, cost of the affected and excess cost.

    The input has one row per condition, so the unpartitioned windows see 11 rows.
    """
    burden = (F.col("cost_impact") * F.col("people_with_condition")).alias("burden")
    base = impact.select("condition_name", "prevalence_pct", "avg_payments_with_condition", burden)

    def ranked(c: str) -> Column:
        return F.rank().over(Window.orderBy(F.col(c).desc_nulls_last())).cast("int")

    return base.select(
        "*",
        ranked("prevalence_pct").alias("prevalence_rank"),
        ranked("avg_payments_with_condition").alias("cost_rank"),
        ranked("burden").alias("burden_rank"),
    )


def condition_cooccurrence(people: DataFrame) -> DataFrame:
    """Counts, lift and Jaccard overlap for each of the 55 pairs of conditions (one pass)."""
    conds = CONDITIONS_REPORT_ORDER
    aggs = [F.count(F.lit(1)).alias("people")]
    aggs += [F.count_if(F.col(c.has)).alias(f"n_{c.stem}") for c in conds]
    pairs = list(itertools.combinations(conds, 2))
    aggs += [F.count_if(F.col(a.has) & F.col(b.has)).alias(f"both_{a.stem}_{b.stem}") for a, b in pairs]
    agg = people.agg(*aggs)
    rows = []
    for a, b in pairs:
        na, nb, both = F.col(f"n_{a.stem}"), F.col(f"n_{b.stem}"), F.col(f"both_{a.stem}_{b.stem}")
        union = na + nb - both
        rows.append({
            "condition_a": F.lit(a.label),
            "condition_b": F.lit(b.label),
            "people": F.col("people"),
            "a_count": na,
            "b_count": nb,
            "both_count": both,
            "lift": F.when((na > 0) & (nb > 0),
                           both.cast("double") * F.col("people").cast("double") / (na.cast("double") * nb)),
            "jaccard": F.when(union > 0, both.cast("double") / union.cast("double")),
        })
    return explode_rows(agg, [], rows)


# ---- people and segments ----------------------------------------------------------------------

def risk_tier_validation(people: DataFrame) -> DataFrame:
    """Per risk tier: payment per claim, conditions, mortality and cost multiple of ``Low Risk``."""
    agg = people.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("people"),
        F.sum("total_claims").alias("total_claims"),
        F.sum("total_claim_payments").cast(TOTAL).alias("total_payments"),
        F.avg("total_chronic_conditions").alias("avg_chronic_conditions"),
        F.count_if(F.col("is_deceased")).alias("deceased"),
    )
    ppc = F.try_divide(F.col("total_payments").cast("double"), F.col("total_claims").cast("double"))
    tiers = agg.withColumn("payment_per_claim", F.when(F.col("total_claims") != 0, ppc))
    # At most five tier rows, so a whole-table window is trivially small.
    low = F.max(F.when(F.col("risk_tier") == "Low Risk", F.col("payment_per_claim"))).over(Window.partitionBy())
    return tiers.select(
        "risk_tier", "people", "total_claims", "total_payments", "payment_per_claim", "avg_chronic_conditions",
        rate_half_up(F.col("deceased"), F.col("people"), 100).alias("mortality_rate_pct"),
        F.when(low != 0, F.col("payment_per_claim") / low).alias("cost_multiple"),
    )


def high_burden_segments(people: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` age, gender, race and risk segments by mean payment per person."""
    keys = ["age_group", "gender", "race", "risk_tier"]
    seg = people.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("people"),
        mean(F.col("total_claim_payments")).alias("avg_payments"),
        F.avg("total_chronic_conditions").alias("avg_chronic_conditions"),
    )
    order = [F.col("avg_payments").desc_nulls_last()] + [F.col(k_).asc_nulls_last() for k_ in keys]
    top = seg.orderBy(*order).limit(k)
    # ``top`` holds at most k rows, so numbering them in one window is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("segment_rank"), *keys,
                      "people", "avg_payments", "avg_chronic_conditions")


def cost_concentration_deciles(people: DataFrame) -> DataFrame:
    """Share of all claim payments carried by each tenth of people, costliest first."""
    ranked = with_global_position(
        people.select("beneficiary_id", "total_claim_payments"),
        [F.col("total_claim_payments").desc(), F.col("beneficiary_id").asc()],
    )
    totals = people.agg(F.count(F.lit(1)).alias("n"), F.sum("total_claim_payments").cast(TOTAL).alias("grand"))
    with_n = attach_single_row(ranked, totals)
    decile = F.ceil(F.col("position") * 10 / F.col("n")).cast("int")
    per = with_n.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("people"),
        F.sum("total_claim_payments").cast(TOTAL).alias("total_payments"),
        F.min("total_claim_payments").cast(TOTAL).alias("min_payments"),
        F.max("total_claim_payments").cast(TOTAL).alias("max_payments"),
        F.first("grand").alias("grand"),
    )
    # At most ten deciles.
    running = F.sum("total_payments").over(Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0))
    return per.select(
        "decile", "people", "total_payments", "min_payments", "max_payments",
        rate_half_up(F.col("total_payments"), F.col("grand"), 100, 2, 2, 2).alias("share_pct"),
        rate_half_up(running.cast(TOTAL), F.col("grand"), 100, 2, 2, 2).alias("cumulative_share_pct"),
    )


def top_cost_beneficiaries_by_state(people: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` costliest people of each state (``row_number() <= k`` is limited map-side)."""
    w = Window.partitionBy("state_code").orderBy(F.col("total_claim_payments").desc(), F.col("beneficiary_id").asc())
    ranked = people.withColumn("state_rank", F.row_number().over(w).cast("int")).where(F.col("state_rank") <= k)
    return ranked.select("state_code", "state_rank", "beneficiary_id", "total_claim_payments", "total_claims",
                         "total_chronic_conditions")


def beneficiary_attribute_conflicts(raw_people: DataFrame) -> DataFrame:
    """People whose yearly rows disagree on birth date, sex, race, state or death date.

    Distinct values are gathered as sets, which are bounded by each column's
    value domain rather than by how many rows a person has.
    """
    cols = {"birth_date": "birth_date_values", "gender_code": "gender_values", "race_code": "race_values",
            "state_code": "state_values", "death_date": "death_date_values"}
    agg = raw_people.where(F.col("beneficiary_id").isNotNull()).groupBy("beneficiary_id").agg(
        F.count(F.lit(1)).alias("yearly_rows"),
        *[F.size(F.collect_set(c)).cast("bigint").alias(n) for c, n in cols.items()],
    )
    return agg.where(F.greatest(*[F.col(n) for n in cols.values()]) > 1)


# ---- claims over time -------------------------------------------------------------------------

def claim_date_dimension(claims: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest claim date.

    Days are generated per calendar year in parallel, so a wide span (far
    future dates) does not land in one task.
    """
    bounds = claims.agg(F.min("claim_from_date").alias("lo"), F.max("claim_from_date").alias("hi"))
    years = bounds.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.year("lo"), F.year("hi"))).alias("y"))
    start = F.greatest(F.col("lo"), F.make_date(F.col("y"), F.lit(1), F.lit(1)))
    end = F.least(F.col("hi"), F.make_date(F.col("y"), F.lit(12), F.lit(31)))
    days = years.repartition("y").select(F.explode(F.sequence(start, end)).alias("date_day"))
    dow = (F.weekday("date_day") + 1).cast("int")
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day_of_month"),
        F.trunc("date_day", "month").alias("month_start"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )


def provider_monthly_trend(claims: DataFrame) -> DataFrame:
    """Monthly claims, patients and payments per provider and claim type."""
    dated = claims.where(F.col("claim_from_date").isNotNull())
    return dated.groupBy("provider_id", "claim_type", F.trunc("claim_from_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("beneficiary_id").alias("patients"),
        F.sum("claim_payment_amount").cast(TOTAL).alias("total_payments"),
        mean(F.col("claim_payment_amount")).alias("avg_payment"),
    )


def provider_yearly_growth(claims: DataFrame) -> DataFrame:
    """Year-over-year change in each provider's claim volume (no gap bridging)."""
    yearly = claims.where(F.col("provider_id").isNotNull() & F.col("claim_from_date").isNotNull()).groupBy(
        "provider_id", "claim_year").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_payment_amount").cast(TOTAL).alias("total_payments"),
    )
    before = Window.partitionBy("provider_id").orderBy("claim_year")  # one row per year
    joined = yearly.withColumn("prior_year_claims", F.when(
        F.lag("claim_year").over(before) == F.col("claim_year") - 1, F.lag("claims").over(before)))
    return joined.select(
        "provider_id", "claim_year", "claims", "total_payments", "prior_year_claims",
        rate_half_up(F.col("claims") - F.col("prior_year_claims"), F.col("prior_year_claims"), 100).alias(
            "claims_growth_pct"),
    )


def monthly_spend_running_total(claims: DataFrame) -> DataFrame:
    """Monthly and cumulative claims and payments per claim type."""
    monthly = claims.where(F.col("claim_from_date").isNotNull()).groupBy(
        "claim_type", F.trunc("claim_from_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("monthly_claims"),
        F.coalesce(F.sum("claim_payment_amount"), F.lit(0)).cast(TOTAL).alias("monthly_payments"),
    )
    # One window partition per claim type holding one row per month.
    w = Window.partitionBy("claim_type").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "claim_type", "month_start", "monthly_claims", "monthly_payments",
        F.sum("monthly_claims").over(w).alias("running_claims"),
        F.sum("monthly_payments").over(w).cast(TOTAL).alias("running_payments"),
    )


def state_claims_rollup(claims_with_people: DataFrame) -> DataFrame:
    """Claims, patients and payments by state, claim type and year with subtotals and a grand total."""
    dated = claims_with_people.where(F.col("claim_from_date").isNotNull())
    rolled = dated.rollup("state_code", "claim_type", "claim_year").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("beneficiary_id").alias("patients"),
        F.sum("claim_payment_amount").cast(TOTAL).alias("total_payments"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("grouping_level"), "state_code", "claim_type", "claim_year",
                         "claims", "patients", "total_payments")


def payment_percentiles_by_claim_type(claims: DataFrame, span: int = 100) -> DataFrame:
    """Exact median, 90th and 99th percentile of claim payment per claim type and year.

    Claims are counted per ``span`` of payment first. Running totals over those
    counts tell which spans hold the wanted ranks, and only their amounts are
    ranked one by one. So no task sees all amounts of a group.
    """
    shares = {"p50_payment": 0.5, "p90_payment": 0.9, "p99_payment": 0.99}
    keys, amount = ["claim_type", "claim_year"], F.col("claim_payment_amount")
    counts = claims.where(amount.isNotNull()).groupBy(*keys, F.floor(amount / span).alias("span"), amount.alias("amount")).agg(
        F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    spans = counts.groupBy(*keys, "span").agg(F.sum("n").alias("held")).select(
        *keys, "span", "held", F.sum("held").over(group).alias("claims"),
        (F.sum("held").over(group.orderBy("span")) - F.col("held")).alias("before"))
    rank = {name: (F.col("claims") - 1) * F.lit(share) for name, share in shares.items()}
    holds = lambda place, first, n: (first <= place) & (place < first + n)
    wanted = [place for r in rank.values() for place in (F.floor(r), F.ceil(r))]
    needed = spans.where(reduce(or_, (holds(place, F.col("before"), F.col("held")) for place in wanted)))

    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in (*keys, "span")]
    amounts = counts.alias("c").join(needed.alias("s"), same).select(*[f"c.{k}" for k in (*keys, "span")], "amount", "n", "claims", "before")
    within = F.sum("n").over(Window.partitionBy(*keys, "span").orderBy("amount")) - F.col("n")
    ranked = amounts.withColumn("first", F.col("before") + within)
    at = lambda place: F.max(F.when(holds(place, F.col("first"), F.col("n")), F.col("amount"))).cast("double")
    ends = [at(end(r)).alias(f"{name}_{end.__name__}") for name, r in rank.items() for end in (F.floor, F.ceil)]
    found = ranked.groupBy(*keys, "claims").agg(*ends)
    return found.select(*keys, "claims", *[
        (F.col(f"{name}_floor") + (r - F.floor(r)) * (F.col(f"{name}_ceil") - F.col(f"{name}_floor"))).alias(name)
        for name, r in rank.items()])


# ---- providers --------------------------------------------------------------------------------

def provider_stay_outliers(performance: DataFrame, factor: float = 1.5) -> DataFrame:
    """Providers whose mean stay is at least ``factor`` times the mean over all providers."""
    cohort = performance.agg(F.avg("avg_length_of_stay").alias("cohort_avg_los"))
    rows = attach_single_row(performance, cohort)
    out = rows.where((F.col("cohort_avg_los") != 0)
                     & (F.col("avg_length_of_stay") >= F.lit(factor) * F.col("cohort_avg_los")))
    return out.select(
        "provider_id", "inpatient_claim_count", "avg_length_of_stay", "cohort_avg_los",
        (F.col("avg_length_of_stay") / F.col("cohort_avg_los")).alias("los_ratio"),
        "avg_patient_age", "avg_patient_chronic_conditions", "high_risk_patient_rate_pct",
    )


def provider_payment_outliers(claims: DataFrame, min_claims: int = 30, threshold: float = 3.0) -> DataFrame:
    """Providers whose mean payment lies ``threshold`` population standard deviations above peers."""
    per = claims.where(F.col("provider_id").isNotNull()).groupBy("provider_id", "claim_type").agg(
        F.count(F.lit(1)).alias("claims"),
        mean(F.col("claim_payment_amount")).alias("avg_payment"),
    )
    peers = per.where((F.col("claims") >= min_claims) & F.col("avg_payment").isNotNull())
    stats = peers.groupBy("claim_type").agg(
        F.avg("avg_payment").alias("peer_mean"), F.stddev_pop("avg_payment").alias("peer_stddev"))
    scored = peers.join(F.broadcast(stats), "claim_type").where(F.col("peer_stddev") != 0)
    z = (F.col("avg_payment") - F.col("peer_mean")) / F.col("peer_stddev")
    return scored.select("provider_id", "claim_type", "claims", "avg_payment", "peer_mean", "peer_stddev",
                         z.alias("z_score")).where(F.col("z_score") >= threshold)


def provider_state_market_share(claims_with_people: DataFrame) -> DataFrame:
    """Each provider's share of the claims of each state's people, ranked within the state."""
    counted = claims_with_people.where(F.col("provider_id").isNotNull() & F.col("state_code").isNotNull()).groupBy(
        "state_code", "provider_id").agg(F.count(F.lit(1)).alias("claims"))
    # Windows run over aggregated rows: one per provider within each state.
    state_total = F.sum("claims").over(Window.partitionBy("state_code"))
    return counted.select(
        "state_code", "provider_id", "claims",
        rate_half_up(F.col("claims"), state_total, 100).alias("share_pct"),
        F.rank().over(Window.partitionBy("state_code").orderBy(F.col("claims").desc())).cast("int").alias(
            "state_rank"),
    )


def drg_cost_summary(inpatient: DataFrame) -> DataFrame:
    """Inpatient volume, cost, stay and out-of-pocket burden per diagnosis related group."""
    return inpatient.groupBy("drg_code").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("beneficiary_id").alias("patients"),
        F.sum("claim_payment_amount").cast(TOTAL).alias("total_payments"),
        mean(F.col("claim_payment_amount")).alias("avg_payment"),
        F.avg("length_of_stay_days").alias("avg_length_of_stay"),
        F.max("length_of_stay_days").alias("max_length_of_stay"),
        mean(F.col("beneficiary_out_of_pocket")).alias("avg_out_of_pocket"),
    )


def attending_physician_summary(claims: DataFrame) -> DataFrame:
    """Claim volume, patients, providers, payments and active period per attending physician."""
    return claims.groupBy("attending_physician_npi").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("claim_type") == INPATIENT).alias("inpatient_claims"),
        F.count_if(F.col("claim_type") == OUTPATIENT).alias("outpatient_claims"),
        F.count_distinct("beneficiary_id").alias("patients"),
        F.count_distinct("provider_id").alias("providers"),
        F.sum("claim_payment_amount").cast(TOTAL).alias("total_payments"),
        mean(F.col("claim_payment_amount")).alias("avg_payment"),
        F.min("claim_from_date").alias("first_claim_date"),
        F.max("claim_from_date").alias("last_claim_date"),
    )


# ---- codes ------------------------------------------------------------------------------------

def _claim_code_rows(raw: DataFrame, claim_type: str, slots: tuple[str, ...], family: str | None) -> DataFrame | None:
    """One row per claim row and distinct code: ``claim_type, [code_family,] beneficiary_id, code, n``.

    ``n`` counts the code's slots within the row, so rows holding a code are
    counted without a row id and repeated rows stay separate.
    """
    present = [s for s in slots if s in raw.columns]
    if not present:
        return None
    keys = [F.lit(claim_type).alias("claim_type")] + ([F.lit(family).alias("code_family")] if family else [])
    codes = F.filter(F.array(*[F.col(s) for s in present]), lambda x: x.isNotNull())
    base = raw.where(F.col("claim_id").isNotNull() & F.col("beneficiary_id").isNotNull()).select(
        *keys, "beneficiary_id", codes.alias("__codes"))
    per_code = F.transform(
        F.array_distinct(F.col("__codes")),
        lambda c: F.struct(c.alias("code"), F.size(F.filter(F.col("__codes"), lambda x: x == c)).alias("n")),
    )
    names = ["claim_type"] + (["code_family"] if family else [])
    return base.select(*names, "beneficiary_id", F.inline(per_code))


def _code_frequency(parts: list[DataFrame | None], keys: list[str]) -> DataFrame:
    parts = [p for p in parts if p is not None]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy(*keys, "code").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_distinct("beneficiary_id").alias("patients"),
    )


def diagnosis_code_frequency(raw_inpatient: DataFrame, raw_outpatient: DataFrame) -> DataFrame:
    """How often each diagnosis code appears on claims, by claim type."""
    parts = [_claim_code_rows(raw_inpatient, INPATIENT, DIAGNOSIS_SLOTS, None),
             _claim_code_rows(raw_outpatient, OUTPATIENT, DIAGNOSIS_SLOTS, None)]
    return _code_frequency(parts, ["claim_type"])


def procedure_code_frequency(raw_inpatient: DataFrame, raw_outpatient: DataFrame) -> DataFrame:
    """How often each procedure code appears on claims, by claim type and code family."""
    parts = [
        _claim_code_rows(raw_inpatient, INPATIENT, PROCEDURE_SLOTS, "icd9_procedure"),
        _claim_code_rows(raw_outpatient, OUTPATIENT, PROCEDURE_SLOTS, "icd9_procedure"),
        _claim_code_rows(raw_outpatient, OUTPATIENT, HCPCS_SLOTS, "hcpcs"),
    ]
    return _code_frequency(parts, ["claim_type", "code_family"])


# ---- stays ------------------------------------------------------------------------------------

def inpatient_readmissions_30d(inpatient: DataFrame) -> DataFrame:
    """Flag stays followed by another admission of the same person within 30 days of discharge.

    Stays are first folded into one row per person and day with the number of
    admissions that day. A window over those rows (bounded by the calendar
    span, however many stays a person has) gives, for every day, the first
    admission day on or after it and the first strictly after it. Each stay
    then looks up its discharge day by key; when the only admission found is
    the stay's own, the next admission day after it is used. No pairs of stays
    are formed.
    """
    key = "beneficiary_id"
    stays = inpatient.groupBy(key, "claim_id").agg(
        F.min("admission_date").alias("admission_date"), F.max("discharge_date").alias("discharge_date"))
    stays = stays.where(F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull())
    days = stays.select(key, F.col("admission_date").alias("day"), F.lit(1).alias("adm")).unionByName(
        stays.select(key, F.col("discharge_date").alias("day"), F.lit(0).alias("adm")))
    per_day = days.groupBy(key, "day").agg(F.sum("adm").alias("admissions"))
    newest_first = Window.partitionBy(key).orderBy(F.col("day").desc())
    admission_day = F.when(F.col("admissions") > 0, F.col("day"))
    timeline = per_day.select(
        key, "day", "admissions",
        F.min(admission_day).over(newest_first.rowsBetween(Window.unboundedPreceding, 0)).alias("on_or_after"),
        F.min(admission_day).over(newest_first.rowsBetween(Window.unboundedPreceding, -1)).alias("after"),
    )
    found = stays.join(
        timeline.select(key, F.col("day").alias("discharge_date"), F.col("on_or_after").alias("candidate")),
        [key, "discharge_date"])
    candidates = timeline.select(key, F.col("day").alias("candidate"), F.col("admissions").alias("candidate_count"),
                                 F.col("after").alias("candidate_next"))
    found = found.join(candidates, [key, "candidate"], "left")
    own_only = (F.col("candidate") == F.col("admission_date")) & (F.col("candidate_count") == 1)
    nxt = F.when(own_only, F.col("candidate_next")).otherwise(F.col("candidate"))
    gap = F.datediff(nxt, F.col("discharge_date"))
    return found.select(
        key, "claim_id", "admission_date", "discharge_date",
        nxt.alias("next_admission_date"), gap.cast("int").alias("days_to_next_admission"),
        F.coalesce(gap <= 30, F.lit(False)).alias("readmitted_30d"),
    )
