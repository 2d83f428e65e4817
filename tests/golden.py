"""A hand-built set of raw extract rows with known answers (made up for the tests)."""

from claimlens.domain import BENEFICIARY_HEADERS, DIAGNOSIS_SLOTS, INPATIENT_HEADERS, OUTPATIENT_HEADERS
from claimlens.plans.build import ClaimsBuild

AS_OF = "2011-01-01"

BENEFICIARY_COLUMNS = list(BENEFICIARY_HEADERS.values())
INPATIENT_COLUMNS = list(INPATIENT_HEADERS.values()) + list(DIAGNOSIS_SLOTS)
OUTPATIENT_COLUMNS = list(OUTPATIENT_HEADERS.values()) + list(DIAGNOSIS_SLOTS)

FLAG_COLUMNS = [c for c in BENEFICIARY_COLUMNS if c.endswith("_flag")]


def person(pid, birth, death, gender, race, state, flags=()):
    row = {c: None for c in BENEFICIARY_COLUMNS}
    row.update(beneficiary_id=pid, birth_date=birth, death_date=death, gender_code=gender, race_code=race,
               state_code=state)
    for f in FLAG_COLUMNS:
        row[f] = "1" if f[: -len("_flag")] in flags else "2"
    return row


PEOPLE = [
    person("B1", "19431231", None, "2", "1", "01", ("diabetes", "chf", "copd")),
    person("B1", "19421231", None, "1", "1", "01"),
    person("B2", "19290615", "UNKNOWN", "1", "2", "01"),
    person("B3", "19xx0101", None, "9", "7", "02", ("diabetes",)),
    person("B4", "19400101", None, "2", "1", "01"),
    person(None, "19500101", None, "1", "1", "01"),
]


def stay(cid, pid, start, admit, discharge, provider, paid, primary, deductible, blood):
    row = {c: None for c in INPATIENT_COLUMNS}
    row.update(claim_id=cid, beneficiary_id=pid, claim_from_date=start, admission_date=admit,
               discharge_date=discharge, provider_id=provider, claim_payment_amount=paid,
               primary_payer_paid_amount=primary, inpatient_deductible_amount=deductible,
               blood_deductible_amount=blood)
    return row


STAYS = [
    stay("C1", "B1", "20080101", "20080101", "20080105", "P1", "1000.00", "250.00", "100", "50"),
    stay("C2", "B2", "20090301", "20090301", "20090227", None, "-200.00", "0", None, None),
    stay("C3", "B9", "20090229", None, None, "P2", "abc", "0", None, None),
]


def visit(cid, pid, start, end, provider, paid, primary, deductible, coinsurance, blood):
    row = {c: None for c in OUTPATIENT_COLUMNS}
    row.update(claim_id=cid, beneficiary_id=pid, claim_from_date=start, claim_thru_date=end, provider_id=provider,
               claim_payment_amount=paid, primary_payer_paid_amount=primary, part_b_deductible_amount=deductible,
               part_b_coinsurance_amount=coinsurance, blood_deductible_amount=blood)
    return row


VISITS = [
    visit("C1", "B1", "20080101", "20080101", "P1", "100.00", "300.00", "10", "20", "5"),
    visit("C4", "B2", "20080610", "20080612", "P1", "50.00", "0", None, None, None),
    visit("C5", "B2", "20990101", "20990101", None, "0.00", "0", None, None, None),
]


def frame(spark, rows, columns):
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema)


def golden_build(spark) -> ClaimsBuild:
    return ClaimsBuild(
        frame(spark, PEOPLE, BENEFICIARY_COLUMNS),
        frame(spark, STAYS, INPATIENT_COLUMNS),
        frame(spark, VISITS, OUTPATIENT_COLUMNS),
        AS_OF,
    )
