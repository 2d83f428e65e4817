"""The staged and intermediate datasets as SQL, for views that outlive a session.

A catalog view is kept as SQL text, so each dataset is stated here over the raw
tables and the views below it. Labels, bands and conditions come from
``claimlens.domain``, which the DataFrame versions of the datasets use too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from claimlens.domain import (
    AGE_BANDS,
    BENEFICIARY_HEADERS,
    CONDITIONS_REPORT_ORDER,
    CONDITIONS_SOURCE_ORDER,
    GENDER_LABELS,
    INPATIENT,
    INPATIENT_HEADERS,
    KEY_NULL_PLACEHOLDER,
    OUTPATIENT,
    OUTPATIENT_HEADERS,
    RACE_LABELS,
    RISK_TIERS,
    UNKNOWN,
)
from claimlens.functions.parsing import MONEY, sql_string
from claimlens.plans.intermediate import TOTAL
from claimlens.plans.staging import OUT_OF_POCKET
from claimlens.sources.raw_tables import FILE_ID, LOAD

STAGING = "staging"
INTERMEDIATE = "intermediate"


def _date(name: str) -> str:
    return f"CASE WHEN {name} RLIKE '^[0-9]{{8}}$' THEN try_to_date({name}, 'yyyyMMdd') END"


def _money(name: str) -> str:
    return f"try_cast({name} AS {MONEY})"


def _whole(name: str) -> str:
    return f"CAST(round({_money(name)}, 0) AS bigint)"


def _total(names: Sequence[str]) -> str:
    return f"CAST({' + '.join(f'coalesce({_money(name)}, 0)' for name in names)} AS {OUT_OF_POCKET})"


def _decoded(name: str, labels: Mapping[str, str]) -> str:
    cases = " ".join(f"WHEN {sql_string(code)} THEN {sql_string(label)}" for code, label in labels.items())
    return f"CASE {name} {cases} ELSE {sql_string(UNKNOWN)} END"


def _banded(value: str, bands: Sequence[tuple[str, int | None, int | None]]) -> str:
    def within(low: int | None, high: int | None) -> str:
        return " AND ".join([f"{value} >= {low}"] * (low is not None) + [f"{value} <= {high}"] * (high is not None))

    cases = " ".join(f"WHEN {within(low, high)} THEN {sql_string(label)}" for label, low, high in bands)
    return f"CASE {cases} ELSE {sql_string(UNKNOWN)} END"


def _mean(name: str) -> str:
    return f"try_divide(CAST(sum({name}) AS double), CAST(count({name}) AS double))"


def _columns(expressions: Mapping[str, str]) -> str:
    return ", ".join(name if name == sql else f"{sql} AS {name}" for name, sql in expressions.items())


def _same(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def raw_rows(table_path: str, columns: Sequence[str]) -> str:
    """A query over a raw table: of every source file loaded so far, the rows of its latest load."""
    latest = f"SELECT {FILE_ID}, max(struct(committed, {LOAD})).{LOAD} AS {LOAD} FROM parquet.`{table_path}/commits/*` GROUP BY {FILE_ID}"
    return f"SELECT {', '.join(columns)} FROM parquet.`{table_path}/data/*` AS rows LEFT SEMI JOIN ({latest}) AS files USING ({FILE_ID}, {LOAD})"


def _beneficiaries(raw: str) -> str:
    others = [name for name in BENEFICIARY_HEADERS.values() if name not in ("beneficiary_id", "birth_date")]
    order = ", ".join(["birth_date DESC NULLS LAST", *[f"{name} ASC NULLS LAST" for name in others]])
    money = ("inpatient_reimbursement", "outpatient_reimbursement", "carrier_reimbursement")
    months = ("hi_coverage_months", "smi_coverage_months", "hmo_coverage_months", "part_d_coverage_months")
    flags = {c.has: f"{c.flag} <=> '1'" for c in CONDITIONS_SOURCE_ORDER}
    typed = _same("beneficiary_id") | {name: _date(name) for name in ("birth_date", "death_date")} | {
        "gender": _decoded("gender_code", GENDER_LABELS), "race": _decoded("race_code", RACE_LABELS),
    } | _same("state_code", "county_code", "esrd_indicator") | {name: _whole(name) for name in months} | flags | {
        "total_chronic_conditions": " + ".join(f"CAST({flag} AS int)" for flag in flags.values()),
        "is_deceased": "kept.death_date IS NOT NULL",
    } | {name: _money(name) for name in money} | {"total_reimbursement": _total(money)}
    ranked = f"SELECT *, row_number() OVER (PARTITION BY beneficiary_id ORDER BY {order}) AS place FROM ({raw}) WHERE beneficiary_id IS NOT NULL"
    return f"SELECT {_columns(typed)} FROM ({ranked}) AS kept WHERE place = 1"


def _staged_claims(raw: str, kind: str) -> str:
    people = ("provider_id", "attending_physician_npi", "operating_physician_npi", "other_physician_npi")
    paid = ("claim_payment_amount", "primary_payer_paid_amount")
    typed = _same("claim_id", "beneficiary_id", "segment") | {name: _date(name) for name in ("claim_from_date", "claim_thru_date")}
    if kind == INPATIENT:
        own = ("inpatient_deductible_amount", "coinsurance_amount")
        typed |= {name: _date(name) for name in ("admission_date", "discharge_date")}
        typed |= {"length_of_stay_days": f"datediff({_date('discharge_date')}, {_date('admission_date')})"}
        typed |= _same(*people, "admitting_diagnosis_code", "drg_code") | {name: _money(name) for name in (*paid, *own, "per_diem_amount")}
        typed |= {"utilization_day_count": _whole("utilization_day_count")}
    else:
        own = ("part_b_deductible_amount", "part_b_coinsurance_amount", "blood_deductible_amount")
        typed |= {"claim_duration_days": f"datediff({_date('claim_thru_date')}, {_date('claim_from_date')})"}
        typed |= _same(*people) | {name: _money(name) for name in (*paid, *own)}
    typed |= {"beneficiary_out_of_pocket": _total(own), "claim_type": sql_string(kind)}
    return f"SELECT {_columns(typed)} FROM ({raw}) WHERE claim_id IS NOT NULL AND beneficiary_id IS NOT NULL"


def _combined_claims(inpatient: str, outpatient: str) -> str:
    key = ", ".join(f"coalesce(CAST({name} AS string), {sql_string(KEY_NULL_PLACEHOLDER)})" for name in ("claim_id", "claim_type", "claim_from_date"))

    def aligned(source: str, duration: str, diagnosis: str, drg: str, part_b: str) -> str:
        return f"SELECT " + _columns({"claim_key": f"md5(concat_ws('-', {key}))"} | _same(
            "claim_id", "beneficiary_id", "claim_type", "claim_from_date", "claim_thru_date") | {
            "claim_year": "year(claim_from_date)", "claim_month": "month(claim_from_date)"} | _same("provider_id", "attending_physician_npi") | {
            "primary_diagnosis_code": diagnosis, "drg_code": drg, "duration_days": duration} | _same(
            "claim_payment_amount", "primary_payer_paid_amount", "beneficiary_out_of_pocket") | {
            "part_b_deductible_amount": f"CAST({part_b} AS decimal(18,2))",
            "medicare_payment_ratio": "CAST(CASE WHEN claim_payment_amount > 0 THEN round(primary_payer_paid_amount / claim_payment_amount, 4) END AS double)",
        }) + f" FROM {source}"

    none = "CAST(NULL AS string)"
    return (aligned(inpatient, "length_of_stay_days", "admitting_diagnosis_code", "drg_code", "NULL") + " UNION ALL "
            + aligned(outpatient, "claim_duration_days", none, none, "part_b_deductible_amount"))


def _claims_with_people(claims: str, people: str) -> str:
    of_claim = ("claim_key", "claim_id", "claim_type", "claim_from_date", "claim_thru_date", "claim_year", "claim_month", "provider_id",
                "attending_physician_npi", "primary_diagnosis_code", "drg_code", "duration_days", "claim_payment_amount",
                "primary_payer_paid_amount", "beneficiary_out_of_pocket", "medicare_payment_ratio")
    of_person = ("beneficiary_id", "gender", "race", "state_code", "birth_date", "death_date", "is_deceased", "total_chronic_conditions",
                 "total_reimbursement", *[c.has for c in CONDITIONS_REPORT_ORDER])
    age = "(year(claims.claim_from_date) - year(people.birth_date))"
    listed = {name: f"claims.{name}" for name in of_claim} | {name: f"people.{name}" for name in of_person} | {
        "age_at_claim": age, "age_group": _banded(age, AGE_BANDS), "risk_tier": _banded("people.total_chronic_conditions", RISK_TIERS)}
    return f"SELECT {_columns(listed)} FROM {claims} AS claims LEFT JOIN {people} AS people ON claims.beneficiary_id = people.beneficiary_id"


def _enriched_people(people: str, inpatient: str, outpatient: str, as_of: dt.date | str | None) -> str:
    def history(source: str, kind: str, *more: str) -> str:
        measures = [f"count(1) AS total_{kind}_claims", f"CAST(sum(claim_payment_amount) AS {TOTAL}) AS total_{kind}_payments",
                    f"{_mean('claim_payment_amount')} AS avg_{kind}_payment", *more,
                    f"min(claim_from_date) AS first_{kind}_date", f"max(claim_from_date) AS last_{kind}_date"]
        return f"(SELECT beneficiary_id, {', '.join(measures)} FROM {source} GROUP BY beneficiary_id)"

    def zero(name: str, kind: str) -> str:
        return f"CAST(coalesce({name}, 0) AS {kind})"

    def side(kind: str, *more: tuple[str, str]) -> dict[str, str]:
        counted = ((f"total_{kind}_claims", "bigint"), (f"total_{kind}_payments", TOTAL), (f"avg_{kind}_payment", "double"), *more)
        return {name: zero(name, sql_type) for name, sql_type in counted} | _same(f"first_{kind}_date", f"last_{kind}_date")

    today = f"DATE{sql_string(str(as_of))}" if as_of else "current_date()"
    age = f"(year({today}) - year(birth_date))"
    stays = (("avg_length_of_stay", "double"), ("max_length_of_stay", "int"))
    listed = {"beneficiary_id": "people.beneficiary_id"} | _same(
        "birth_date", "death_date", "gender", "race", "state_code", "is_deceased", "total_chronic_conditions", "total_reimbursement",
        *[c.has for c in CONDITIONS_REPORT_ORDER]) | {
        "current_age": age, "age_group": _banded(age, AGE_BANDS), "risk_tier": _banded("total_chronic_conditions", RISK_TIERS),
    } | side("inpatient", *stays) | side("outpatient") | {
        "total_claims": f"{zero('total_inpatient_claims', 'bigint')} + {zero('total_outpatient_claims', 'bigint')}",
        "total_claim_payments": f"CAST({zero('total_inpatient_payments', TOTAL)} + {zero('total_outpatient_payments', TOTAL)} AS {TOTAL})"}
    ip = history(inpatient, "inpatient", "avg(length_of_stay_days) AS avg_length_of_stay", "max(length_of_stay_days) AS max_length_of_stay")
    return (f"SELECT {_columns(listed)} FROM {people} AS people LEFT JOIN {ip} AS stays ON people.beneficiary_id = stays.beneficiary_id "
            f"LEFT JOIN {history(outpatient, 'outpatient')} AS visits ON people.beneficiary_id = visits.beneficiary_id")


def _providers(claims: str) -> str:
    def side(kind: str, *more: str) -> str:
        measures = [f"count(1) AS {kind}_claim_count", f"CAST(sum(claim_payment_amount) AS {TOTAL}) AS {kind}_total_payments",
                    f"{_mean('claim_payment_amount')} AS {kind}_avg_payment", *more, f"count(DISTINCT beneficiary_id) AS {kind}_unique_patients"]
        return f"(SELECT provider_id, {', '.join(measures)} FROM {claims} WHERE claim_type = {sql_string(kind)} GROUP BY provider_id)"

    types = {"inpatient_claim_count": "bigint", "inpatient_total_payments": TOTAL, "inpatient_avg_payment": "double", "avg_length_of_stay": "double",
             "inpatient_unique_patients": "bigint", "outpatient_claim_count": "bigint", "outpatient_total_payments": TOTAL,
             "outpatient_avg_payment": "double", "outpatient_unique_patients": "bigint"}
    sides = {name: f"CAST(coalesce({name}, 0) AS {sql_type})" for name, sql_type in types.items()}

    def both(measure: str) -> str:
        return f"{sides[f'inpatient_{measure}']} + {sides[f'outpatient_{measure}']}"

    listed = {"provider_id": "coalesce(stays.provider_id, visits.provider_id)"} | sides | {
        "total_claim_count": both("claim_count"), "total_payments": f"CAST({both('total_payments')} AS {TOTAL})",
        "total_unique_patients": both("unique_patients")}
    return (f"SELECT {_columns(listed)} FROM {side(INPATIENT, 'avg(duration_days) AS avg_length_of_stay')} AS stays "
            f"FULL JOIN {side(OUTPATIENT)} AS visits ON stays.provider_id = visits.provider_id")


def view_definitions(raw_paths: Mapping[str, str], as_of: dt.date | str | None = None, prefix: str = "") -> dict[tuple[str, str], str]:
    """``(schema, view): query`` for the seven datasets, each after those that it reads.

    ``raw_paths`` holds the raw tables ``beneficiaries``, ``inpatient_claims``
    and ``outpatient_claims``. Without ``as_of``, ages are those of the day on
    which a view is read. ``prefix`` stands before both schema names.
    """
    staging, intermediate = prefix + STAGING, prefix + INTERMEDIATE
    people, inpatient, outpatient = (f"`{staging}`.`stage_{name}`" for name in ("beneficiaries", "inpatient_claims", "outpatient_claims"))
    claims = f"`{intermediate}`.`claims_combined`"
    return {
        (staging, "stage_beneficiaries"): _beneficiaries(raw_rows(raw_paths["beneficiaries"], list(BENEFICIARY_HEADERS.values()))),
        (staging, "stage_inpatient_claims"): _staged_claims(raw_rows(raw_paths["inpatient_claims"], list(INPATIENT_HEADERS.values())), INPATIENT),
        (staging, "stage_outpatient_claims"): _staged_claims(raw_rows(raw_paths["outpatient_claims"], list(OUTPATIENT_HEADERS.values())), OUTPATIENT),
        (intermediate, "claims_combined"): _combined_claims(inpatient, outpatient),
        (intermediate, "claims_with_beneficiary"): _claims_with_people(claims, people),
        (intermediate, "beneficiaries_enriched"): _enriched_people(people, inpatient, outpatient, as_of),
        (intermediate, "providers_summary"): _providers(claims),
    }
