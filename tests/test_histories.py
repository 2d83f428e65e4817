"""Whole claims, care episodes and attribute versions against plain Python versions of them."""

import datetime as dt
from collections import defaultdict

import pytest

from claimlens.domain import BENEFICIARY_HEADERS
from claimlens.jobs import analyses, datasets
from claimlens.plans.histories import attribute_versions, consolidated_claims
from claimlens.plans.staging import stage_beneficiaries
from tests.compare import assert_same_rows, spark_rows

WINDOW = 90


def _staged(spark, folder):
    return datasets.stage_inpatient_claims(spark, folder), datasets.stage_outpatient_claims(spark, folder)


def _claims(*staged):
    """Payments, segments, repeats and last day by person, claim, type and first day."""
    sent = defaultdict(list)
    for row in (r for table in staged for r in table.collect()):
        sent[row.beneficiary_id, row.claim_id, row.claim_type, row.claim_from_date].append(row)
    found = {}
    for key, rows in sent.items():
        distinct = set(rows)
        paid = [r.claim_payment_amount for r in distinct if r.claim_payment_amount is not None]
        ends = [r.claim_thru_date for r in distinct if r.claim_thru_date]
        found[key] = (max(ends, default=None), len(distinct), len(rows) - len(distinct), sum(paid) if paid else None)
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_claims_count_once(spark, request, folder):
    inpatient, outpatient = _staged(spark, request.getfixturevalue(folder))
    expected = [(*key, *rest) for key, rest in _claims(inpatient, outpatient).items()]
    columns = ["beneficiary_id", "claim_id", "claim_type", "claim_from_date", "claim_thru_date", "segments",
               "repeated_rows", "claim_payment_amount"]
    found = consolidated_claims(inpatient, outpatient)
    assert_same_rows(spark_rows(found.select(*columns)), expected, columns)
    again = consolidated_claims(inpatient.union(inpatient), outpatient)
    kept = [c for c in found.columns if c != "repeated_rows"]
    assert_same_rows(spark_rows(again.select(*kept)), spark_rows(found.select(*kept)), kept)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_episodes_cover_stays_and_the_care_after_them(spark, request, folder):
    path = request.getfixturevalue(folder)
    inpatient, outpatient = _staged(spark, path)
    rows_of = defaultdict(list)
    for row in inpatient.collect():
        rows_of[row.beneficiary_id, row.claim_id].append(row)
    stays = defaultdict(list)
    for (person, claim), rows in rows_of.items():
        starts = [r.admission_date for r in rows if r.admission_date]
        ends = [r.discharge_date for r in rows if r.discharge_date]
        if starts and ends and max(ends) >= min(starts):
            stays[person].append((min(starts), claim, max(ends)))
    claims = defaultdict(list)
    for (person, _, kind, day), (_, _, _, paid) in _claims(inpatient, outpatient).items():
        claims[person].append((day, kind, paid or 0))

    expected = []
    for person, of_person in stays.items():
        end = dt.date.min
        for start, claim, discharged in sorted(of_person):
            if start <= end:
                continue
            end = discharged + dt.timedelta(WINDOW)
            within = [c for c in claims[person] if c[0] and start <= c[0] <= end]
            sums = [sum(paid for _, kind, paid in within if kind == k) for k in ("inpatient", "outpatient")]
            least = [min((r[c] for r in rows_of[person, claim] if r[c] is not None), default=None) for c in ("provider_id", "drg_code")]
            later = sum(start <= s[0] <= end for s in of_person) - 1
            expected.append((person, claim, start, end, *least, later, len(within), *sums, sum(sums)))
    found = analyses.inpatient_episode_costs(spark, path, WINDOW)
    assert_same_rows(spark_rows(found), expected, found.columns)


def _people(spark, *rows):
    """Made-up yearly rows: person, year, state and death date."""
    names = list(BENEFICIARY_HEADERS.values())
    given = [{"beneficiary_id": p, "state_code": s, "death_date": d, "gender_code": "1"} for p, _, s, d in rows]
    values = [tuple(g.get(n) for n in names) + (row[1],) for g, row in zip(given, rows)]
    return spark.createDataFrame(values, ", ".join(f"{n} string" for n in names) + ", year int")


def test_attributes_that_return_open_a_new_version(spark):
    people = _people(spark, ("a", 2009, "07", None), ("a", 2008, "05", None), ("a", 2008, "05", None), ("a", 2010, "07", None),
                     ("a", 2011, "05", None), ("b", 2008, None, None), ("b", 2009, None, "20090301"), (None, 2008, "05", None),
                     ("c", None, "05", None))
    found = attribute_versions(people, "year").orderBy("beneficiary_id", "valid_from_year").select(
        "beneficiary_id", "valid_from_year", "valid_to_year", "is_current", "state_code", "is_deceased")
    assert spark_rows(found) == [
        ("a", 2008, 2008, False, "05", False), ("a", 2009, 2010, False, "07", False), ("a", 2011, 2011, True, "05", False),
        ("b", 2008, 2008, False, None, False), ("b", 2009, 2009, True, None, True)]


def test_the_latest_year_wins_where_rows_have_one(spark):
    people = _people(spark, ("a", 2008, "05", None), ("a", 2010, "09", None), ("a", 2009, "01", None))
    assert stage_beneficiaries(people, recency="year").first().state_code == "09"
    assert stage_beneficiaries(people).first().state_code == "01"
