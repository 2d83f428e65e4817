"""Domain constants: extract headers, labels, bands and the chronic conditions.

These values define the public data layout of the extracts and marts and
must stay exactly as written.
"""

from __future__ import annotations

from dataclasses import dataclass

# Source header (lower case) -> readable raw column, beneficiary summary extract,
# in the raw table's column order.
BENEFICIARY_HEADERS: dict[str, str] = {
    "desynpuf_id": "beneficiary_id",
    "bene_birth_dt": "birth_date",
    "bene_death_dt": "death_date",
    "bene_sex_ident_cd": "gender_code",
    "bene_race_cd": "race_code",
    "bene_esrd_ind": "esrd_indicator",
    "sp_state_code": "state_code",
    "bene_county_cd": "county_code",
    "bene_hi_cvrage_tot_mons": "hi_coverage_months",
    "bene_smi_cvrage_tot_mons": "smi_coverage_months",
    "bene_hmo_cvrage_tot_mons": "hmo_coverage_months",
    "plan_cvrg_mos_num": "part_d_coverage_months",
    "sp_alzhdmta": "alzheimer_flag",
    "sp_chf": "chf_flag",
    "sp_chrnkidn": "chronic_kidney_flag",
    "sp_cncr": "cancer_flag",
    "sp_copd": "copd_flag",
    "sp_depressn": "depression_flag",
    "sp_diabetes": "diabetes_flag",
    "sp_ischmcht": "ischemic_heart_flag",
    "sp_osteoprs": "osteoporosis_flag",
    "sp_ra_oa": "arthritis_flag",
    "sp_strketia": "stroke_flag",
    "medreimb_ip": "inpatient_reimbursement",
    "benres_ip": "inpatient_beneficiary_resp",
    "pppymt_ip": "inpatient_payer_payment",
    "medreimb_op": "outpatient_reimbursement",
    "benres_op": "outpatient_beneficiary_resp",
    "pppymt_op": "outpatient_payer_payment",
    "medreimb_car": "carrier_reimbursement",
    "benres_car": "carrier_beneficiary_resp",
    "pppymt_car": "carrier_payer_payment",
}

# Source header (lower case) -> readable raw column, inpatient claims extract.
INPATIENT_HEADERS: dict[str, str] = {
    "desynpuf_id": "beneficiary_id",
    "clm_id": "claim_id",
    "segment": "segment",
    "clm_from_dt": "claim_from_date",
    "clm_thru_dt": "claim_thru_date",
    "prvdr_num": "provider_id",
    "clm_pmt_amt": "claim_payment_amount",
    "nch_prmry_pyr_clm_pd_amt": "primary_payer_paid_amount",
    "at_physn_npi": "attending_physician_npi",
    "op_physn_npi": "operating_physician_npi",
    "ot_physn_npi": "other_physician_npi",
    "clm_admsn_dt": "admission_date",
    "admtng_icd9_dgns_cd": "admitting_diagnosis_code",
    "clm_pass_thru_per_diem_amt": "per_diem_amount",
    "nch_bene_ip_ddctbl_amt": "inpatient_deductible_amount",
    "nch_bene_pta_coinsrnc_lblty_am": "coinsurance_amount",
    "nch_bene_blood_ddctbl_lblty_am": "blood_deductible_amount",
    "clm_utlztn_day_cnt": "utilization_day_count",
    "nch_bene_dschrg_dt": "discharge_date",
    "clm_drg_cd": "drg_code",
}

# Source header (lower case) -> readable raw column, outpatient claims extract.
OUTPATIENT_HEADERS: dict[str, str] = {
    "desynpuf_id": "beneficiary_id",
    "clm_id": "claim_id",
    "segment": "segment",
    "clm_from_dt": "claim_from_date",
    "clm_thru_dt": "claim_thru_date",
    "prvdr_num": "provider_id",
    "clm_pmt_amt": "claim_payment_amount",
    "nch_prmry_pyr_clm_pd_amt": "primary_payer_paid_amount",
    "at_physn_npi": "attending_physician_npi",
    "op_physn_npi": "operating_physician_npi",
    "ot_physn_npi": "other_physician_npi",
    "nch_bene_blood_ddctbl_lblty_am": "blood_deductible_amount",
    "nch_bene_ptb_ddctbl_amt": "part_b_deductible_amount",
    "nch_bene_ptb_coinsrnc_amt": "part_b_coinsurance_amount",
}

# Unmapped header families kept at ingest (name contains the fragment).
INPATIENT_CODE_FAMILIES: tuple[str, ...] = ("icd9_dgns", "icd9_prcdr")
OUTPATIENT_CODE_FAMILIES: tuple[str, ...] = ("icd9_dgns", "icd9_prcdr", "hcpcs")

# Repeating code columns as the extracts carry them.
DIAGNOSIS_SLOTS = tuple(f"icd9_dgns_cd_{i}" for i in range(1, 11))
PROCEDURE_SLOTS = tuple(f"icd9_prcdr_cd_{i}" for i in range(1, 7))
HCPCS_SLOTS = tuple(f"hcpcs_cd_{i}" for i in range(1, 46))

# Text that counts as a missing value in an extract field (the common
# spreadsheet and dataframe spellings of "no value").
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Case-insensitive file-name fragments that identify each extract.
BENEFICIARY_FILE = "beneficiary_summary"
INPATIENT_FILE = "inpatient_claims"
OUTPATIENT_FILE = "outpatient_claims"


@dataclass(frozen=True)
class Condition:
    """A chronic condition: column stem, report label and raw flag column."""

    stem: str
    label: str

    @property
    def flag(self) -> str:
        return f"{self.stem}_flag"

    @property
    def has(self) -> str:
        return f"has_{self.stem}"


# The eleven chronic conditions in extract (source) order.
CONDITIONS_SOURCE_ORDER: tuple[Condition, ...] = (
    Condition("alzheimer", "Alzheimer"),
    Condition("chf", "CHF"),
    Condition("chronic_kidney", "Chronic Kidney"),
    Condition("cancer", "Cancer"),
    Condition("copd", "COPD"),
    Condition("depression", "Depression"),
    Condition("diabetes", "Diabetes"),
    Condition("ischemic_heart", "Ischemic Heart"),
    Condition("osteoporosis", "Osteoporosis"),
    Condition("arthritis", "Arthritis"),
    Condition("stroke", "Stroke"),
)

# The same conditions in report order, used by every downstream dataset.
REPORT_ORDER = (
    "diabetes", "chf", "cancer", "copd", "chronic_kidney", "alzheimer",
    "depression", "ischemic_heart", "osteoporosis", "arthritis", "stroke",
)
_BY_STEM = {c.stem: c for c in CONDITIONS_SOURCE_ORDER}
CONDITIONS_REPORT_ORDER: tuple[Condition, ...] = tuple(_BY_STEM[s] for s in REPORT_ORDER)

# Conditions whose prevalence rate the outcomes mart reports.
RATED_CONDITIONS = ("diabetes", "chf", "cancer", "copd", "chronic_kidney")

# Code -> label decodes; any other value, or none, is "Unknown".
GENDER_LABELS = {"1": "Male", "2": "Female"}
RACE_LABELS = {
    "1": "White",
    "2": "Black",
    "3": "Other",
    "4": "Asian",
    "5": "Hispanic",
    "6": "North American Native",
}
UNKNOWN = "Unknown"

# Age bands: (label, lowest age, highest age) inclusive; None means open.
AGE_BANDS = (
    ("Pediatric (0-17)", None, 17),
    ("Adult (18-44)", 18, 44),
    ("Middle-Aged (45-64)", 45, 64),
    ("Senior (65-79)", 65, 79),
    ("Elderly (80+)", 80, None),
)

# Risk tiers by number of chronic conditions, inclusive ranges.
RISK_TIERS = (
    ("Low Risk", None, 0),
    ("Moderate Risk", 1, 2),
    ("High Risk", 3, 5),
    ("Very High Risk", 6, None),
)

# Provider size tiers by total claim count, inclusive ranges.
PROVIDER_SIZE_TIERS = (
    ("Large", 10000, None),
    ("Medium", 1000, 9999),
    ("Small", 100, 999),
    ("Micro", None, 99),
)

INPATIENT = "inpatient"
OUTPATIENT = "outpatient"

# Placeholder the claim key writes for a missing part.
KEY_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

GENDER_VALUES = ("Male", "Female", UNKNOWN)
AGE_GROUP_VALUES = tuple(b[0] for b in AGE_BANDS) + (UNKNOWN,)
RISK_TIER_VALUES = tuple(t[0] for t in RISK_TIERS) + (UNKNOWN,)
SIZE_TIER_VALUES = tuple(t[0] for t in PROVIDER_SIZE_TIERS)

# Full text layout of each extract as files arrive (every field is a string).
BENEFICIARY_EXTRACT_COLUMNS = tuple(BENEFICIARY_HEADERS)
INPATIENT_EXTRACT_COLUMNS = tuple(INPATIENT_HEADERS) + DIAGNOSIS_SLOTS + PROCEDURE_SLOTS + HCPCS_SLOTS
OUTPATIENT_EXTRACT_COLUMNS = (
    tuple(OUTPATIENT_HEADERS) + DIAGNOSIS_SLOTS + PROCEDURE_SLOTS + ("admtng_icd9_dgns_cd",) + HCPCS_SLOTS
)
