"""Readmissions against a brute-force search over crafted stays (made up for the test)."""

import datetime as dt

from claimlens.plans.analyses import inpatient_readmissions_30d

D = dt.date

ROWS = [
    # person, claim, admission, discharge (several rows of one claim form one stay)
    ("A", "1", D(2009, 1, 1), D(2009, 1, 5)),
    ("A", "2", D(2009, 1, 5), D(2009, 1, 5)),      # same-day stay admitted on A1's discharge day
    ("A", "3", D(2009, 1, 5), D(2009, 1, 20)),     # second admission on the same day
    ("A", "4", D(2009, 3, 1), D(2009, 2, 20)),     # discharged before admission
    ("A", "4", D(2009, 2, 28), D(2009, 3, 2)),     # another segment of stay 4
    ("B", "9", D(2010, 6, 1), D(2010, 6, 1)),      # lone same-day stay: its own admission never counts
    ("C", "5", D(2010, 1, 1), D(2010, 1, 10)),
    ("C", "6", D(2010, 2, 15), D(2010, 2, 16)),    # 36 days later
    ("C", "7", None, D(2010, 3, 1)),               # no admission date: left out
]


def brute_force(rows):
    stays = {}
    for p, c, a, d in rows:
        s = stays.setdefault((p, c), [[], []])
        if a:
            s[0].append(a)
        if d:
            s[1].append(d)
    full = {k: (min(v[0]), max(v[1])) for k, v in stays.items() if v[0] and v[1]}
    out = {}
    for (p, c), (a, d) in full.items():
        later = [a2 for (p2, c2), (a2, _) in full.items() if p2 == p and c2 != c and a2 >= d]
        nxt = min(later) if later else None
        gap = (nxt - d).days if nxt else None
        out[(p, c)] = (a, d, nxt, gap, gap is not None and gap <= 30)
    return out


def test_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, "beneficiary_id string, claim_id string, admission_date date, discharge_date date")
    got = {(r.beneficiary_id, r.claim_id): (r.admission_date, r.discharge_date, r.next_admission_date,
                                            r.days_to_next_admission, r.readmitted_30d)
           for r in inpatient_readmissions_30d(df).collect()}
    assert got == brute_force(ROWS)
    assert got[("A", "1")][2] == D(2009, 1, 5)
    assert got[("B", "9")][2] is None
