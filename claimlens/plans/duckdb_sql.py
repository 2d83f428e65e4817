"""DuckDB SQL stating what the main datasets, marts, checks and analyses return.

Each constant is a complete query over the three extract tables registered as
views ``beneficiary_summary``, ``inpatient_claims`` and ``outpatient_claims``
(source header names). They restate the rules independently of the Spark
code so tests can compare the two. ``as_of`` is the run date
(``current_date``), the jobs' default.
"""

from __future__ import annotations

from claimlens.domain import (
    BENEFICIARY_HEADERS,
    CONDITIONS_REPORT_ORDER,
    CONDITIONS_SOURCE_ORDER,
    DIAGNOSIS_SLOTS,
    HCPCS_SLOTS,
    INPATIENT_HEADERS,
    KEY_NULL_PLACEHOLDER,
    MISSING_TOKENS,
    OUTPATIENT_HEADERS,
    PROCEDURE_SLOTS,
    RATED_CONDITIONS,
)
from claimlens.plans.quality import ACCEPTED_VALUE_CHECKS, NOT_NULL_CHECKS, RELATIONSHIP_CHECKS, UNIQUE_CHECKS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _nt(col: str) -> str:
    return f'CASE WHEN "{col}" IN ({_TOKENS}) THEN NULL ELSE "{col}" END'


def _conform(headers: dict[str, str], extra: tuple[str, ...] = ()) -> str:
    cols = [f"{_nt(h)} AS {n}" for h, n in headers.items()] + [f"{_nt(c)} AS {c}" for c in extra]
    return ",\n        ".join(cols)


def _date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"


def _money(x: str) -> str:
    return f"TRY_CAST({x} AS DECIMAL(18,2))"


def _whole(x: str) -> str:
    return f"CAST(round({_money(x)}, 0) AS BIGINT)"


def _rate(num: str, den: str, factor: int = 1, places: int = 2, num_scale: int = 0, den_scale: int = 0) -> str:
    """Half-up ``round(factor * num / den, places)`` in exact integer arithmetic."""
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {factor * 10 ** places * 10 ** den_scale})"
    d = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * {q} AS DOUBLE) / {float(10 ** places)} END)")


_RAW_BENE_COLS = list(BENEFICIARY_HEADERS.values())
_SURVIVOR_ORDER = ", ".join(
    ["birth_date DESC NULLS LAST"]
    + [f"{c} ASC NULLS LAST" for c in _RAW_BENE_COLS if c not in ("beneficiary_id", "birth_date")]
)
_FLAGS = ",\n        ".join(f"coalesce({c.flag} = '1', false) AS {c.has}" for c in CONDITIONS_SOURCE_ORDER)
_COUNT = " + ".join(f"CAST(coalesce({c.flag} = '1', false) AS INTEGER)" for c in CONDITIONS_SOURCE_ORDER)
_HAS_REPORT = ", ".join(c.has for c in CONDITIONS_REPORT_ORDER)
_PH = f"'{KEY_NULL_PLACEHOLDER}'"

_AGE_GROUP = """CASE WHEN {a} IS NULL THEN 'Unknown' WHEN {a} <= 17 THEN 'Pediatric (0-17)'
            WHEN {a} <= 44 THEN 'Adult (18-44)' WHEN {a} <= 64 THEN 'Middle-Aged (45-64)'
            WHEN {a} <= 79 THEN 'Senior (65-79)' ELSE 'Elderly (80+)' END"""
_RISK_TIER = """CASE WHEN {n} IS NULL THEN 'Unknown' WHEN {n} = 0 THEN 'Low Risk' WHEN {n} <= 2 THEN 'Moderate Risk'
            WHEN {n} <= 5 THEN 'High Risk' ELSE 'Very High Risk' END"""

# Every staged and intermediate dataset as common table expressions.
STAGED_DATASETS = f"""
WITH raw_beneficiaries AS (
    SELECT {_conform(BENEFICIARY_HEADERS)}
    FROM beneficiary_summary
), raw_inpatient_claims AS (
    SELECT {_conform(INPATIENT_HEADERS, DIAGNOSIS_SLOTS + PROCEDURE_SLOTS)}
    FROM inpatient_claims
), raw_outpatient_claims AS (
    SELECT {_conform(OUTPATIENT_HEADERS, DIAGNOSIS_SLOTS + PROCEDURE_SLOTS + HCPCS_SLOTS)}
    FROM outpatient_claims
), survivors AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY beneficiary_id ORDER BY {_SURVIVOR_ORDER}) AS rn
        FROM raw_beneficiaries WHERE beneficiary_id IS NOT NULL
    ) WHERE rn = 1
), stage_beneficiaries AS (
    SELECT beneficiary_id, {_date('birth_date')} AS birth_date, {_date('death_date')} AS death_date,
        CASE gender_code WHEN '1' THEN 'Male' WHEN '2' THEN 'Female' ELSE 'Unknown' END AS gender,
        CASE race_code WHEN '1' THEN 'White' WHEN '2' THEN 'Black' WHEN '3' THEN 'Other' WHEN '4' THEN 'Asian'
            WHEN '5' THEN 'Hispanic' WHEN '6' THEN 'North American Native' ELSE 'Unknown' END AS race,
        state_code, county_code, esrd_indicator,
        {_whole('hi_coverage_months')} AS hi_coverage_months, {_whole('smi_coverage_months')} AS smi_coverage_months,
        {_whole('hmo_coverage_months')} AS hmo_coverage_months,
        {_whole('part_d_coverage_months')} AS part_d_coverage_months,
        {_FLAGS},
        CAST({_COUNT} AS INTEGER) AS total_chronic_conditions,
        death_date IS NOT NULL AS is_deceased,
        {_money('inpatient_reimbursement')} AS inpatient_reimbursement,
        {_money('outpatient_reimbursement')} AS outpatient_reimbursement,
        {_money('carrier_reimbursement')} AS carrier_reimbursement,
        CAST(coalesce({_money('inpatient_reimbursement')}, 0) + coalesce({_money('outpatient_reimbursement')}, 0)
             + coalesce({_money('carrier_reimbursement')}, 0) AS DECIMAL(20,2)) AS total_reimbursement
    FROM survivors
), stage_inpatient_claims AS (
    SELECT claim_id, beneficiary_id, segment, {_date('claim_from_date')} AS claim_from_date,
        {_date('claim_thru_date')} AS claim_thru_date, {_date('admission_date')} AS admission_date,
        {_date('discharge_date')} AS discharge_date,
        CAST(date_diff('day', {_date('admission_date')}, {_date('discharge_date')}) AS INTEGER) AS length_of_stay_days,
        provider_id, attending_physician_npi, operating_physician_npi, other_physician_npi,
        admitting_diagnosis_code, drg_code,
        {_money('claim_payment_amount')} AS claim_payment_amount,
        {_money('primary_payer_paid_amount')} AS primary_payer_paid_amount,
        {_money('inpatient_deductible_amount')} AS inpatient_deductible_amount,
        {_money('coinsurance_amount')} AS coinsurance_amount,
        {_money('per_diem_amount')} AS per_diem_amount,
        {_whole('utilization_day_count')} AS utilization_day_count,
        CAST(coalesce({_money('inpatient_deductible_amount')}, 0) + coalesce({_money('coinsurance_amount')}, 0)
             AS DECIMAL(20,2)) AS beneficiary_out_of_pocket,
        'inpatient' AS claim_type
    FROM raw_inpatient_claims WHERE claim_id IS NOT NULL AND beneficiary_id IS NOT NULL
), stage_outpatient_claims AS (
    SELECT claim_id, beneficiary_id, segment, {_date('claim_from_date')} AS claim_from_date,
        {_date('claim_thru_date')} AS claim_thru_date,
        CAST(date_diff('day', {_date('claim_from_date')}, {_date('claim_thru_date')}) AS INTEGER) AS claim_duration_days,
        provider_id, attending_physician_npi, operating_physician_npi, other_physician_npi,
        {_money('claim_payment_amount')} AS claim_payment_amount,
        {_money('primary_payer_paid_amount')} AS primary_payer_paid_amount,
        {_money('part_b_deductible_amount')} AS part_b_deductible_amount,
        {_money('part_b_coinsurance_amount')} AS part_b_coinsurance_amount,
        {_money('blood_deductible_amount')} AS blood_deductible_amount,
        CAST(coalesce({_money('part_b_deductible_amount')}, 0) + coalesce({_money('part_b_coinsurance_amount')}, 0)
             + coalesce({_money('blood_deductible_amount')}, 0) AS DECIMAL(20,2)) AS beneficiary_out_of_pocket,
        'outpatient' AS claim_type
    FROM raw_outpatient_claims WHERE claim_id IS NOT NULL AND beneficiary_id IS NOT NULL
), combined_parts AS (
    SELECT claim_id, beneficiary_id, claim_type, claim_from_date, claim_thru_date, provider_id,
        attending_physician_npi, admitting_diagnosis_code AS primary_diagnosis_code, drg_code,
        length_of_stay_days AS duration_days, claim_payment_amount, primary_payer_paid_amount,
        beneficiary_out_of_pocket, CAST(NULL AS DECIMAL(18,2)) AS part_b_deductible_amount
    FROM stage_inpatient_claims
    UNION ALL
    SELECT claim_id, beneficiary_id, claim_type, claim_from_date, claim_thru_date, provider_id,
        attending_physician_npi, NULL, NULL, claim_duration_days, claim_payment_amount, primary_payer_paid_amount,
        beneficiary_out_of_pocket, part_b_deductible_amount
    FROM stage_outpatient_claims
), claims_combined AS (
    SELECT md5(concat_ws('-', coalesce(claim_id, {_PH}), coalesce(claim_type, {_PH}),
                         coalesce(CAST(claim_from_date AS VARCHAR), {_PH}))) AS claim_key,
        claim_id, beneficiary_id, claim_type, claim_from_date, claim_thru_date,
        CAST(year(claim_from_date) AS INTEGER) AS claim_year, CAST(month(claim_from_date) AS INTEGER) AS claim_month,
        provider_id, attending_physician_npi, primary_diagnosis_code, drg_code, duration_days,
        claim_payment_amount, primary_payer_paid_amount, beneficiary_out_of_pocket, part_b_deductible_amount,
        CASE WHEN claim_payment_amount > 0 THEN
            {_rate('primary_payer_paid_amount', 'claim_payment_amount', 1, 4, 2, 2)} END AS medicare_payment_ratio
    FROM combined_parts
), claims_with_beneficiary AS (
    SELECT c.claim_key, c.claim_id, c.claim_type, c.claim_from_date, c.claim_thru_date, c.claim_year,
        c.claim_month, c.provider_id, c.attending_physician_npi, c.primary_diagnosis_code, c.drg_code,
        c.duration_days, c.claim_payment_amount, c.primary_payer_paid_amount, c.beneficiary_out_of_pocket,
        c.medicare_payment_ratio, p.beneficiary_id, p.gender, p.race, p.state_code, p.birth_date, p.death_date,
        p.is_deceased, p.total_chronic_conditions, p.total_reimbursement, {", ".join("p." + c.has for c in CONDITIONS_REPORT_ORDER)},
        CAST(year(c.claim_from_date) - year(p.birth_date) AS INTEGER) AS age_at_claim,
        {_AGE_GROUP.format(a="(year(c.claim_from_date) - year(p.birth_date))")} AS age_group,
        {_RISK_TIER.format(n="p.total_chronic_conditions")} AS risk_tier
    FROM claims_combined c LEFT JOIN stage_beneficiaries p ON c.beneficiary_id = p.beneficiary_id
), ip_history AS (
    SELECT beneficiary_id, count(*) AS n, sum(claim_payment_amount) AS pay, avg(claim_payment_amount) AS avg_pay,
        avg(length_of_stay_days) AS avg_los, max(length_of_stay_days) AS max_los,
        min(claim_from_date) AS first_date, max(claim_from_date) AS last_date
    FROM stage_inpatient_claims GROUP BY beneficiary_id
), op_history AS (
    SELECT beneficiary_id, count(*) AS n, sum(claim_payment_amount) AS pay, avg(claim_payment_amount) AS avg_pay,
        min(claim_from_date) AS first_date, max(claim_from_date) AS last_date
    FROM stage_outpatient_claims GROUP BY beneficiary_id
), beneficiaries_enriched AS (
    SELECT p.beneficiary_id, p.birth_date, p.death_date, p.gender, p.race, p.state_code, p.is_deceased,
        p.total_chronic_conditions, p.total_reimbursement, {", ".join("p." + c.has for c in CONDITIONS_REPORT_ORDER)},
        CAST(year(current_date) - year(p.birth_date) AS INTEGER) AS current_age,
        {_AGE_GROUP.format(a="(year(current_date) - year(p.birth_date))")} AS age_group,
        {_RISK_TIER.format(n="p.total_chronic_conditions")} AS risk_tier,
        coalesce(i.n, 0) AS total_inpatient_claims, CAST(coalesce(i.pay, 0) AS DECIMAL(38,2)) AS total_inpatient_payments,
        coalesce(i.avg_pay, 0) AS avg_inpatient_payment, coalesce(i.avg_los, 0) AS avg_length_of_stay,
        CAST(coalesce(i.max_los, 0) AS INTEGER) AS max_length_of_stay,
        i.first_date AS first_inpatient_date, i.last_date AS last_inpatient_date,
        coalesce(o.n, 0) AS total_outpatient_claims, CAST(coalesce(o.pay, 0) AS DECIMAL(38,2)) AS total_outpatient_payments,
        coalesce(o.avg_pay, 0) AS avg_outpatient_payment,
        o.first_date AS first_outpatient_date, o.last_date AS last_outpatient_date,
        coalesce(i.n, 0) + coalesce(o.n, 0) AS total_claims,
        CAST(coalesce(i.pay, 0) + coalesce(o.pay, 0) AS DECIMAL(38,2)) AS total_claim_payments
    FROM stage_beneficiaries p
    LEFT JOIN ip_history i ON p.beneficiary_id = i.beneficiary_id
    LEFT JOIN op_history o ON p.beneficiary_id = o.beneficiary_id
), ip_providers AS (
    SELECT provider_id, count(*) AS n, sum(claim_payment_amount) AS pay, avg(claim_payment_amount) AS avg_pay,
        avg(duration_days) AS avg_los, count(DISTINCT beneficiary_id) AS patients
    FROM claims_combined WHERE claim_type = 'inpatient' GROUP BY provider_id
), op_providers AS (
    SELECT provider_id, count(*) AS n, sum(claim_payment_amount) AS pay, avg(claim_payment_amount) AS avg_pay,
        count(DISTINCT beneficiary_id) AS patients
    FROM claims_combined WHERE claim_type = 'outpatient' GROUP BY provider_id
), providers_summary AS (
    SELECT coalesce(i.provider_id, o.provider_id) AS provider_id,
        coalesce(i.n, 0) AS inpatient_claim_count, CAST(coalesce(i.pay, 0) AS DECIMAL(38,2)) AS inpatient_total_payments,
        coalesce(i.avg_pay, 0) AS inpatient_avg_payment, coalesce(i.avg_los, 0) AS avg_length_of_stay,
        coalesce(i.patients, 0) AS inpatient_unique_patients,
        coalesce(o.n, 0) AS outpatient_claim_count, CAST(coalesce(o.pay, 0) AS DECIMAL(38,2)) AS outpatient_total_payments,
        coalesce(o.avg_pay, 0) AS outpatient_avg_payment, coalesce(o.patients, 0) AS outpatient_unique_patients,
        coalesce(i.n, 0) + coalesce(o.n, 0) AS total_claim_count,
        CAST(coalesce(i.pay, 0) + coalesce(o.pay, 0) AS DECIMAL(38,2)) AS total_payments,
        coalesce(i.patients, 0) + coalesce(o.patients, 0) AS total_unique_patients
    FROM ip_providers i FULL OUTER JOIN op_providers o ON i.provider_id = o.provider_id
)
"""

STAGED_BENEFICIARIES = STAGED_DATASETS + "SELECT * FROM stage_beneficiaries"
STAGED_INPATIENT_CLAIMS = STAGED_DATASETS + "SELECT * FROM stage_inpatient_claims"
STAGED_OUTPATIENT_CLAIMS = STAGED_DATASETS + "SELECT * FROM stage_outpatient_claims"
COMBINED_CLAIMS = STAGED_DATASETS + "SELECT * FROM claims_combined"
CLAIMS_WITH_PEOPLE = STAGED_DATASETS + "SELECT * FROM claims_with_beneficiary"
ENRICHED_PEOPLE = STAGED_DATASETS + "SELECT * FROM beneficiaries_enriched"
PROVIDER_SIDES = STAGED_DATASETS + "SELECT * FROM providers_summary"

_MONTHLY_BODY = """
SELECT claim_year, claim_month, CAST(date_trunc('month', claim_from_date) AS DATE) AS claim_month_start,
    claim_type, age_group, risk_tier, gender, race, state_code,
    count(*) AS total_claims, count(DISTINCT beneficiary_id) AS unique_patients,
    count(DISTINCT provider_id) AS unique_providers,
    CAST(sum(claim_payment_amount) AS DECIMAL(38,2)) AS total_medicare_payments,
    avg(claim_payment_amount) AS avg_medicare_payment,
    min(claim_payment_amount) AS min_claim_payment, max(claim_payment_amount) AS max_claim_payment,
    CAST(sum(beneficiary_out_of_pocket) AS DECIMAL(38,2)) AS total_beneficiary_out_of_pocket,
    avg(beneficiary_out_of_pocket) AS avg_beneficiary_out_of_pocket,
    CAST(sum(primary_payer_paid_amount) AS DECIMAL(38,2)) AS total_primary_payer_paid,
    avg(duration_days) AS avg_duration_days, max(duration_days) AS max_duration_days,
    avg(CAST(medicare_payment_ratio AS DECIMAL(18,4))) AS avg_medicare_payment_ratio
FROM claims_with_beneficiary WHERE claim_from_date IS NOT NULL
GROUP BY ALL
"""

_CONDITION_COUNTS = ",\n    ".join(
    f"count(*) FILTER (WHERE {c.has}) AS {c.stem}_count" for c in CONDITIONS_REPORT_ORDER)
_CONDITION_RATES = ",\n    ".join(
    f"{_rate(f'count(*) FILTER (WHERE has_{s})', 'count(*)', 100)} AS {s}_rate_pct" for s in RATED_CONDITIONS)

_OUTCOMES_BODY = f"""
SELECT age_group, gender, race, state_code, risk_tier,
    count(*) AS total_beneficiaries, count(*) FILTER (WHERE is_deceased) AS deceased_count,
    count(*) FILTER (WHERE total_claims > 0) AS beneficiaries_with_claims,
    {_rate('count(*) FILTER (WHERE is_deceased)', 'count(*)', 100)} AS mortality_rate_pct,
    {_CONDITION_COUNTS},
    {_CONDITION_RATES},
    avg(total_chronic_conditions) AS avg_chronic_conditions, max(total_chronic_conditions) AS max_chronic_conditions,
    avg(total_claims) AS avg_claims_per_beneficiary, avg(total_inpatient_claims) AS avg_inpatient_claims,
    avg(total_outpatient_claims) AS avg_outpatient_claims, sum(total_claims) AS total_claims,
    CAST(sum(total_claim_payments) AS DECIMAL(38,2)) AS total_payments,
    avg(total_claim_payments) AS avg_payments_per_beneficiary,
    avg(avg_length_of_stay) AS avg_length_of_stay, max(max_length_of_stay) AS max_length_of_stay
FROM beneficiaries_enriched
GROUP BY ALL
"""

_MIX_BODY = """
    SELECT provider_id, avg(age_at_claim) AS avg_patient_age,
        avg(total_chronic_conditions) AS avg_patient_chronic_conditions,
        count(DISTINCT beneficiary_id) FILTER (WHERE age_group = 'Senior (65-79)') AS senior_patients,
        count(DISTINCT beneficiary_id) FILTER (WHERE age_group = 'Elderly (80+)') AS elderly_patients,
        count(DISTINCT beneficiary_id) FILTER (WHERE risk_tier = 'High Risk') AS high_risk_patients,
        count(DISTINCT beneficiary_id) FILTER (WHERE risk_tier = 'Very High Risk') AS very_high_risk_patients,
        count(DISTINCT beneficiary_id) FILTER (WHERE gender = 'Female') AS female_patients,
        count(DISTINCT beneficiary_id) FILTER (WHERE gender = 'Male') AS male_patients,
        count(DISTINCT claim_year) AS years_active
    FROM claims_with_beneficiary GROUP BY provider_id
"""

_SCORECARD_BODY = f"""
SELECT p.provider_id, total_claim_count, inpatient_claim_count, outpatient_claim_count, total_unique_patients,
    inpatient_unique_patients, outpatient_unique_patients, total_payments, inpatient_total_payments,
    outpatient_total_payments, inpatient_avg_payment, outpatient_avg_payment,
    {_rate('total_payments', 'total_unique_patients', 1, 2, 2)} AS revenue_per_patient,
    {_rate('total_claim_count', 'total_unique_patients')} AS claims_per_patient,
    avg_length_of_stay, m.avg_patient_age, m.avg_patient_chronic_conditions, m.senior_patients, m.elderly_patients,
    m.high_risk_patients, m.very_high_risk_patients, m.female_patients, m.male_patients, m.years_active,
    {_rate('m.high_risk_patients + m.very_high_risk_patients', 'total_unique_patients', 100)}
        AS high_risk_patient_rate_pct,
    CASE WHEN total_claim_count >= 10000 THEN 'Large' WHEN total_claim_count >= 1000 THEN 'Medium'
         WHEN total_claim_count >= 100 THEN 'Small' ELSE 'Micro' END AS provider_size_tier
FROM providers_summary p LEFT JOIN mix m ON p.provider_id = m.provider_id
"""

_UNPIVOT_CONDITIONS = "\n    UNION ALL\n    ".join(
    f"SELECT '{c.label}' AS condition_name, age_group, gender, race, {c.has} AS flag, total_claim_payments, "
    f"total_claims, avg_length_of_stay FROM beneficiaries_enriched"
    for c in CONDITIONS_REPORT_ORDER)

_CONDITION_MART_BODY = f"""
SELECT condition_name, age_group, gender, race, count(*) AS total_beneficiaries,
    count(*) FILTER (WHERE flag) AS beneficiaries_with_condition,
    count(*) FILTER (WHERE NOT flag) AS beneficiaries_without_condition,
    {_rate('count(*) FILTER (WHERE flag)', 'count(*)', 100)} AS condition_prevalence_pct,
    avg(total_claim_payments) FILTER (WHERE flag) AS avg_payments_with_condition,
    avg(total_claim_payments) FILTER (WHERE NOT flag) AS avg_payments_without_condition,
    avg(total_claim_payments) FILTER (WHERE flag) - avg(total_claim_payments) FILTER (WHERE NOT flag)
        AS avg_cost_impact,
    avg(total_claims) FILTER (WHERE flag) AS avg_claims_with_condition,
    avg(total_claims) FILTER (WHERE NOT flag) AS avg_claims_without_condition,
    avg(avg_length_of_stay) FILTER (WHERE flag) AS avg_los_with_condition,
    avg(avg_length_of_stay) FILTER (WHERE NOT flag) AS avg_los_without_condition
FROM per_condition GROUP BY ALL
"""

CONDITION_COST_IMPACT = STAGED_DATASETS + f"""
, per_condition AS (
    {_UNPIVOT_CONDITIONS}
)
SELECT condition_name, count(*) FILTER (WHERE flag) AS people_with_condition,
    {_rate('count(*) FILTER (WHERE flag)', 'count(*)', 100)} AS prevalence_pct,
    avg(total_claim_payments) FILTER (WHERE flag) AS avg_payments_with_condition,
    avg(total_claim_payments) FILTER (WHERE NOT flag) AS avg_payments_without_condition,
    avg(total_claim_payments) FILTER (WHERE flag) - avg(total_claim_payments) FILTER (WHERE NOT flag) AS cost_impact,
    avg(avg_length_of_stay) FILTER (WHERE flag) AS avg_los_with_condition,
    avg(avg_length_of_stay) FILTER (WHERE NOT flag) AS avg_los_without_condition,
    avg(avg_length_of_stay) FILTER (WHERE flag) - avg(avg_length_of_stay) FILTER (WHERE NOT flag) AS los_impact
FROM per_condition GROUP BY condition_name
"""

# The staged datasets plus the four marts, as common table expressions.
MART_DATASETS = STAGED_DATASETS + f"""
, claims_summary AS ({_MONTHLY_BODY})
, beneficiary_outcomes AS ({_OUTCOMES_BODY})
, mix AS ({_MIX_BODY})
, provider_performance AS ({_SCORECARD_BODY})
, per_condition AS (
    {_UNPIVOT_CONDITIONS}
)
, condition_analysis AS ({_CONDITION_MART_BODY})
"""

MONTHLY_CLAIMS_SUMMARY = MART_DATASETS + "SELECT * FROM claims_summary"
POPULATION_OUTCOMES = MART_DATASETS + "SELECT * FROM beneficiary_outcomes"
PROVIDER_SCORECARD = MART_DATASETS + "SELECT * FROM provider_performance"
CONDITION_COST_MART = MART_DATASETS + "SELECT * FROM condition_analysis"

FUTURE_DATED_CLAIMS = STAGED_DATASETS + """
SELECT claim_id, claim_type, claim_from_date FROM claims_combined WHERE claim_from_date > current_date
"""
NEGATIVE_PAYMENTS = STAGED_DATASETS + """
SELECT claim_id, claim_type, claim_payment_amount FROM claims_combined WHERE claim_payment_amount < 0
"""
DISCHARGED_BEFORE_ADMISSION = STAGED_DATASETS + """
SELECT claim_id, admission_date, discharge_date, length_of_stay_days FROM stage_inpatient_claims
WHERE discharge_date < admission_date
"""
IMPLAUSIBLE_AGES = STAGED_DATASETS + """
SELECT claim_id, beneficiary_id, age_at_claim FROM claims_with_beneficiary WHERE age_at_claim < 0 OR age_at_claim > 125
"""
RATIO_ABOVE_ONE = STAGED_DATASETS + """
SELECT claim_id, claim_type, claim_payment_amount, primary_payer_paid_amount, medicare_payment_ratio
FROM claims_combined WHERE medicare_payment_ratio > 1
"""
ORPHANED_CLAIMS = STAGED_DATASETS + """
SELECT claim_id, claim_type, beneficiary_id FROM claims_combined c
WHERE NOT EXISTS (SELECT 1 FROM stage_beneficiaries p WHERE p.beneficiary_id = c.beneficiary_id)
"""
RAW_RELATIONSHIP_GAPS = STAGED_DATASETS + """
SELECT 'inpatient' AS claim_type, claim_id, beneficiary_id FROM raw_inpatient_claims c
WHERE beneficiary_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_beneficiaries b WHERE b.beneficiary_id = c.beneficiary_id)
UNION ALL
SELECT 'outpatient', claim_id, beneficiary_id FROM raw_outpatient_claims c
WHERE beneficiary_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_beneficiaries b WHERE b.beneficiary_id = c.beneficiary_id)
"""

RISK_TIER_SUMMARY = STAGED_DATASETS + f"""
, tiers AS (
    SELECT risk_tier, count(*) AS people, sum(total_claims) AS total_claims,
        CAST(sum(total_claim_payments) AS DECIMAL(38,2)) AS total_payments,
        CASE WHEN sum(total_claims) <> 0 THEN CAST(sum(total_claim_payments) AS DOUBLE) / sum(total_claims) END
            AS payment_per_claim,
        avg(total_chronic_conditions) AS avg_chronic_conditions,
        {_rate('count(*) FILTER (WHERE is_deceased)', 'count(*)', 100)} AS mortality_rate_pct
    FROM beneficiaries_enriched GROUP BY risk_tier
)
SELECT t.*, CASE WHEN l.payment_per_claim <> 0 THEN t.payment_per_claim / l.payment_per_claim END AS cost_multiple
FROM tiers t LEFT JOIN (SELECT payment_per_claim FROM tiers WHERE risk_tier = 'Low Risk') l ON true
"""

DRG_SUMMARY = STAGED_DATASETS + """
SELECT drg_code, count(*) AS stays, count(DISTINCT beneficiary_id) AS patients,
    CAST(sum(claim_payment_amount) AS DECIMAL(38,2)) AS total_payments, avg(claim_payment_amount) AS avg_payment,
    avg(length_of_stay_days) AS avg_length_of_stay, max(length_of_stay_days) AS max_length_of_stay,
    avg(beneficiary_out_of_pocket) AS avg_out_of_pocket
FROM stage_inpatient_claims GROUP BY drg_code
"""

PHYSICIAN_SUMMARY = STAGED_DATASETS + """
SELECT attending_physician_npi, count(*) AS claims,
    count(*) FILTER (WHERE claim_type = 'inpatient') AS inpatient_claims,
    count(*) FILTER (WHERE claim_type = 'outpatient') AS outpatient_claims,
    count(DISTINCT beneficiary_id) AS patients, count(DISTINCT provider_id) AS providers,
    CAST(sum(claim_payment_amount) AS DECIMAL(38,2)) AS total_payments, avg(claim_payment_amount) AS avg_payment,
    min(claim_from_date) AS first_claim_date, max(claim_from_date) AS last_claim_date
FROM claims_combined GROUP BY attending_physician_npi
"""

PROVIDER_MONTHS = STAGED_DATASETS + """
SELECT provider_id, claim_type, CAST(date_trunc('month', claim_from_date) AS DATE) AS month_start, count(*) AS claims,
    count(DISTINCT beneficiary_id) AS patients, CAST(sum(claim_payment_amount) AS DECIMAL(38,2)) AS total_payments,
    avg(claim_payment_amount) AS avg_payment
FROM claims_combined WHERE claim_from_date IS NOT NULL GROUP BY ALL
"""

PROVIDER_GROWTH = STAGED_DATASETS + f"""
, yearly AS (
    SELECT provider_id, claim_year, count(*) AS claims, CAST(sum(claim_payment_amount) AS DECIMAL(38,2)) AS total_payments
    FROM claims_combined WHERE provider_id IS NOT NULL AND claim_from_date IS NOT NULL GROUP BY ALL
)
SELECT a.provider_id, a.claim_year, a.claims, a.total_payments, b.claims AS prior_year_claims,
    {_rate('a.claims - b.claims', 'b.claims', 100)} AS claims_growth_pct
FROM yearly a LEFT JOIN yearly b ON a.provider_id = b.provider_id AND b.claim_year = a.claim_year - 1
"""

STATE_ROLLUP = STAGED_DATASETS + """
SELECT CASE grouping(state_code, claim_type, claim_year) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
        AS grouping_level,
    state_code, claim_type, claim_year, count(*) AS claims, count(DISTINCT beneficiary_id) AS patients,
    CAST(sum(claim_payment_amount) AS DECIMAL(38,2)) AS total_payments
FROM claims_with_beneficiary WHERE claim_from_date IS NOT NULL
GROUP BY ROLLUP (state_code, claim_type, claim_year)
"""

MONTHLY_RUNNING_SPEND = STAGED_DATASETS + """
, monthly AS (
    SELECT claim_type, CAST(date_trunc('month', claim_from_date) AS DATE) AS month_start, count(*) AS monthly_claims,
        CAST(coalesce(sum(claim_payment_amount), 0) AS DECIMAL(38,2)) AS monthly_payments
    FROM claims_combined WHERE claim_from_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(monthly_claims) OVER w AS running_claims,
    CAST(sum(monthly_payments) OVER w AS DECIMAL(38,2)) AS running_payments
FROM monthly WINDOW w AS (PARTITION BY claim_type ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PAYMENT_PERCENTILES = STAGED_DATASETS + """
SELECT claim_type, claim_year, count(*) AS claims,
    quantile_cont(CAST(claim_payment_amount AS DOUBLE), 0.5) AS p50_payment,
    quantile_cont(CAST(claim_payment_amount AS DOUBLE), 0.9) AS p90_payment,
    quantile_cont(CAST(claim_payment_amount AS DOUBLE), 0.99) AS p99_payment
FROM claims_combined WHERE claim_payment_amount IS NOT NULL GROUP BY ALL
"""

_DIAGNOSIS_SLOT_ROWS = "\n    UNION ALL\n    ".join(
    f"SELECT claim_type, rid, beneficiary_id, {s} AS code FROM raw_rows" for s in DIAGNOSIS_SLOTS)

DIAGNOSIS_FREQUENCY = STAGED_DATASETS + f"""
, raw_rows AS (
    SELECT 'inpatient' AS claim_type, row_number() OVER () AS rid, * FROM (
        SELECT beneficiary_id, {", ".join(DIAGNOSIS_SLOTS)} FROM raw_inpatient_claims
        WHERE claim_id IS NOT NULL AND beneficiary_id IS NOT NULL)
    UNION ALL
    SELECT 'outpatient', -row_number() OVER (), * FROM (
        SELECT beneficiary_id, {", ".join(DIAGNOSIS_SLOTS)} FROM raw_outpatient_claims
        WHERE claim_id IS NOT NULL AND beneficiary_id IS NOT NULL)
), slots AS (
    {_DIAGNOSIS_SLOT_ROWS}
)
SELECT claim_type, code, count(*) AS occurrences, count(DISTINCT rid) AS claim_rows,
    count(DISTINCT beneficiary_id) AS patients
FROM slots WHERE code IS NOT NULL GROUP BY claim_type, code
"""

READMISSIONS = STAGED_DATASETS + """
, stays AS (
    SELECT beneficiary_id, claim_id, min(admission_date) AS admission_date, max(discharge_date) AS discharge_date
    FROM stage_inpatient_claims GROUP BY beneficiary_id, claim_id
    HAVING min(admission_date) IS NOT NULL AND max(discharge_date) IS NOT NULL
), nexts AS (
    SELECT a.beneficiary_id, a.claim_id, a.admission_date, a.discharge_date,
        (SELECT min(b.admission_date) FROM stays b WHERE b.beneficiary_id = a.beneficiary_id
            AND b.claim_id <> a.claim_id AND b.admission_date >= a.discharge_date) AS next_admission_date
    FROM stays a
)
SELECT *, CAST(date_diff('day', discharge_date, next_admission_date) AS INTEGER) AS days_to_next_admission,
    coalesce(date_diff('day', discharge_date, next_admission_date) <= 30, false) AS readmitted_30d
FROM nexts
"""

TOP_STATE_SPENDERS = STAGED_DATASETS + """
SELECT * FROM (
    SELECT state_code, CAST(row_number() OVER (PARTITION BY state_code ORDER BY total_claim_payments DESC,
            beneficiary_id ASC) AS INTEGER) AS state_rank,
        beneficiary_id, total_claim_payments, total_claims, total_chronic_conditions
    FROM beneficiaries_enriched
) WHERE state_rank <= 10
"""

STATE_MARKET_SHARE = STAGED_DATASETS + f"""
, counted AS (
    SELECT state_code, provider_id, count(*) AS claims FROM claims_with_beneficiary
    WHERE provider_id IS NOT NULL AND state_code IS NOT NULL GROUP BY ALL
)
SELECT state_code, provider_id, claims,
    {_rate('claims', 'sum(claims) OVER (PARTITION BY state_code)', 100)} AS share_pct,
    CAST(rank() OVER (PARTITION BY state_code ORDER BY claims DESC) AS INTEGER) AS state_rank
FROM counted
"""

COST_DECILES = STAGED_DATASETS + f"""
, ranked AS (
    SELECT total_claim_payments,
        row_number() OVER (ORDER BY total_claim_payments DESC, beneficiary_id ASC) AS pos,
        count(*) OVER () AS n, sum(total_claim_payments) OVER () AS grand
    FROM beneficiaries_enriched
), deciles AS (
    SELECT CAST(ceil(10.0 * pos / n) AS INTEGER) AS decile, count(*) AS people,
        CAST(sum(total_claim_payments) AS DECIMAL(38,2)) AS total_payments,
        CAST(min(total_claim_payments) AS DECIMAL(38,2)) AS min_payments,
        CAST(max(total_claim_payments) AS DECIMAL(38,2)) AS max_payments, any_value(grand) AS grand
    FROM ranked GROUP BY 1
)
SELECT decile, people, total_payments, min_payments, max_payments,
    {_rate('total_payments', 'grand', 100, 2, 2, 2)} AS share_pct,
    {_rate('sum(total_payments) OVER (ORDER BY decile)', 'grand', 100, 2, 2, 2)} AS cumulative_share_pct
FROM deciles
"""

ATTRIBUTE_CONFLICTS = STAGED_DATASETS + """
SELECT * FROM (
    SELECT beneficiary_id, count(*) AS yearly_rows, count(DISTINCT birth_date) AS birth_date_values,
        count(DISTINCT gender_code) AS gender_values, count(DISTINCT race_code) AS race_values,
        count(DISTINCT state_code) AS state_values, count(DISTINCT death_date) AS death_date_values
    FROM raw_beneficiaries WHERE beneficiary_id IS NOT NULL GROUP BY beneficiary_id
) WHERE greatest(birth_date_values, gender_values, race_values, state_values, death_date_values) > 1
"""

RAW_ROW_COUNTS = """
SELECT 'beneficiaries' AS table_name, count(*) AS row_count FROM beneficiary_summary
UNION ALL SELECT 'inpatient_claims', count(*) FROM inpatient_claims
UNION ALL SELECT 'outpatient_claims', count(*) FROM outpatient_claims
"""


def _in_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


NOT_NULL_COUNTS = MART_DATASETS + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {d}"
    for d, c in NOT_NULL_CHECKS)

UNIQUE_KEY_REPEATS = MART_DATASETS + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {d} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for d, c in UNIQUE_CHECKS)

ACCEPTED_VALUE_GAPS = MART_DATASETS + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {d} WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list(vals)}) GROUP BY {c}"
    for d, c, vals in ACCEPTED_VALUE_CHECKS)

_REPORT_ROWS = (
    [f"SELECT 'not_null:{d}.{c}' AS check_name, 'error' AS severity, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {d}" for d, c in NOT_NULL_CHECKS]
    + [f"SELECT 'unique:{d}.{c}', 'error', (SELECT count(*) FROM (SELECT {c} FROM {d} WHERE {c} IS NOT NULL "
       f"GROUP BY {c} HAVING count(*) > 1))" for d, c in UNIQUE_CHECKS]
    + [f"SELECT 'accepted_values:{d}.{c}', 'error', count(DISTINCT {c}) FILTER (WHERE {c} NOT IN ({_in_list(v)})) "
       f"FROM {d}" for d, c, v in ACCEPTED_VALUE_CHECKS]
    + [f"SELECT 'relationships:{d}.{c}', 'error', count(*) FROM {d} x WHERE {c} IS NOT NULL AND NOT EXISTS "
       f"(SELECT 1 FROM raw_beneficiaries b WHERE b.beneficiary_id = x.{c})" for d, c in RELATIONSHIP_CHECKS]
    + [
        "SELECT 'future_claim_dates', 'error', count(*) FROM claims_combined WHERE claim_from_date > current_date",
        "SELECT 'negative_claim_payments', 'warn', count(*) FROM claims_combined WHERE claim_payment_amount < 0",
        "SELECT 'discharge_before_admission', 'error', count(*) FROM stage_inpatient_claims "
        "WHERE discharge_date < admission_date",
        "SELECT 'implausible_age_at_claim', 'error', count(*) FROM claims_with_beneficiary "
        "WHERE age_at_claim < 0 OR age_at_claim > 125",
        "SELECT 'payment_ratio_above_one', 'warn', count(*) FROM claims_combined WHERE medicare_payment_ratio > 1",
        "SELECT 'orphan_claims', 'error', count(*) FROM claims_combined c WHERE NOT EXISTS "
        "(SELECT 1 FROM stage_beneficiaries p WHERE p.beneficiary_id = c.beneficiary_id)",
    ]
)

QUALITY_REPORT = MART_DATASETS + f"""
SELECT check_name, severity, violations, CASE WHEN violations = 0 THEN 'pass' ELSE severity END AS status
FROM ({" UNION ALL ".join(_REPORT_ROWS)})
"""

CONDITION_DRIVERS = CONDITION_COST_IMPACT.replace(
    "SELECT condition_name, count(*) FILTER (WHERE flag) AS people_with_condition,",
    ", impact AS (SELECT condition_name, count(*) FILTER (WHERE flag) AS people_with_condition,", 1).rstrip() + """
) SELECT condition_name, prevalence_pct, avg_payments_with_condition,
    cost_impact * people_with_condition AS burden,
    CAST(rank() OVER (ORDER BY prevalence_pct DESC NULLS LAST) AS INTEGER) AS prevalence_rank,
    CAST(rank() OVER (ORDER BY avg_payments_with_condition DESC NULLS LAST) AS INTEGER) AS cost_rank,
    CAST(rank() OVER (ORDER BY cost_impact * people_with_condition DESC NULLS LAST) AS INTEGER) AS burden_rank
FROM impact
"""

TOP_SEGMENTS = STAGED_DATASETS + """
SELECT CAST(row_number() OVER (ORDER BY avg_payments DESC, age_group ASC NULLS LAST, gender ASC NULLS LAST,
        race ASC NULLS LAST, risk_tier ASC NULLS LAST) AS INTEGER) AS segment_rank, *
FROM (
    SELECT age_group, gender, race, risk_tier, count(*) AS people, avg(total_claim_payments) AS avg_payments,
        avg(total_chronic_conditions) AS avg_chronic_conditions
    FROM beneficiaries_enriched GROUP BY ALL
)
ORDER BY segment_rank LIMIT 10
"""

STAY_OUTLIERS = MART_DATASETS + """
SELECT provider_id, inpatient_claim_count, avg_length_of_stay, cohort_avg_los,
    avg_length_of_stay / cohort_avg_los AS los_ratio, avg_patient_age, avg_patient_chronic_conditions,
    high_risk_patient_rate_pct
FROM provider_performance, (SELECT avg(avg_length_of_stay) AS cohort_avg_los FROM provider_performance)
WHERE cohort_avg_los <> 0 AND avg_length_of_stay >= 1.5 * cohort_avg_los
"""

CLAIM_CALENDAR = STAGED_DATASETS + """
, days AS (
    SELECT CAST(unnest(generate_series(min(claim_from_date), max(claim_from_date), INTERVAL 1 DAY)) AS DATE) AS date_day
    FROM claims_combined HAVING min(claim_from_date) IS NOT NULL
)
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(quarter(date_day) AS INTEGER) AS quarter,
    CAST(month(date_day) AS INTEGER) AS month, CAST(day(date_day) AS INTEGER) AS day_of_month,
    CAST(date_trunc('month', date_day) AS DATE) AS month_start, CAST(isodow(date_day) AS INTEGER) AS day_of_week,
    isodow(date_day) >= 6 AS is_weekend
FROM days
"""


def _slot_rows(source: str, claim_type: str, family: str, slots) -> str:
    return "\n    UNION ALL\n    ".join(
        f"SELECT '{claim_type}' AS claim_type, '{family}' AS code_family, rid, beneficiary_id, {s} AS code "
        f"FROM {source}" for s in slots)


PROCEDURE_FREQUENCY = STAGED_DATASETS + f"""
, ip_rows AS (
    SELECT row_number() OVER () AS rid, * FROM raw_inpatient_claims
    WHERE claim_id IS NOT NULL AND beneficiary_id IS NOT NULL
), op_rows AS (
    SELECT -row_number() OVER () AS rid, * FROM raw_outpatient_claims
    WHERE claim_id IS NOT NULL AND beneficiary_id IS NOT NULL
), slots AS (
    {_slot_rows("ip_rows", "inpatient", "icd9_procedure", PROCEDURE_SLOTS)}
    UNION ALL
    {_slot_rows("op_rows", "outpatient", "icd9_procedure", PROCEDURE_SLOTS)}
    UNION ALL
    {_slot_rows("op_rows", "outpatient", "hcpcs", HCPCS_SLOTS)}
)
SELECT claim_type, code_family, code, count(*) AS occurrences, count(DISTINCT rid) AS claim_rows,
    count(DISTINCT beneficiary_id) AS patients
FROM slots WHERE code IS NOT NULL GROUP BY claim_type, code_family, code
"""

PAYMENT_OUTLIERS = STAGED_DATASETS + """
, per AS (
    SELECT provider_id, claim_type, count(*) AS claims, avg(claim_payment_amount) AS avg_payment
    FROM claims_combined WHERE provider_id IS NOT NULL GROUP BY ALL
), peers AS (
    SELECT * FROM per WHERE claims >= 30 AND avg_payment IS NOT NULL
), stats AS (
    SELECT claim_type, avg(avg_payment) AS peer_mean, stddev_pop(avg_payment) AS peer_stddev FROM peers GROUP BY ALL
)
SELECT p.provider_id, p.claim_type, p.claims, p.avg_payment, s.peer_mean, s.peer_stddev,
    (p.avg_payment - s.peer_mean) / s.peer_stddev AS z_score
FROM peers p JOIN stats s USING (claim_type)
WHERE s.peer_stddev <> 0 AND (p.avg_payment - s.peer_mean) / s.peer_stddev >= 3
"""

_PAIRS = [(a, b) for i, a in enumerate(CONDITIONS_REPORT_ORDER) for b in CONDITIONS_REPORT_ORDER[i + 1:]]

CONDITION_PAIRS = STAGED_DATASETS + "\nUNION ALL\n".join(
    f"""SELECT '{a.label}' AS condition_a, '{b.label}' AS condition_b, count(*) AS people,
        count(*) FILTER (WHERE {a.has}) AS a_count, count(*) FILTER (WHERE {b.has}) AS b_count,
        count(*) FILTER (WHERE {a.has} AND {b.has}) AS both_count,
        CASE WHEN count(*) FILTER (WHERE {a.has}) > 0 AND count(*) FILTER (WHERE {b.has}) > 0 THEN
            CAST(count(*) FILTER (WHERE {a.has} AND {b.has}) AS DOUBLE) * count(*)
            / (CAST(count(*) FILTER (WHERE {a.has}) AS DOUBLE) * count(*) FILTER (WHERE {b.has})) END AS lift,
        CASE WHEN count(*) FILTER (WHERE {a.has} OR {b.has}) > 0 THEN
            CAST(count(*) FILTER (WHERE {a.has} AND {b.has}) AS DOUBLE)
            / count(*) FILTER (WHERE {a.has} OR {b.has}) END AS jaccard
    FROM stage_beneficiaries"""
    for a, b in _PAIRS)
