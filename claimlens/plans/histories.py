"""What happened to people over time: whole claims, care episodes and changing attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.domain import INPATIENT, OUTPATIENT
from claimlens.functions import surrogate_key
from claimlens.operators import keep_first_per_key
from claimlens.plans.intermediate import TOTAL
from claimlens.plans.staging import beneficiary_survivor_order, type_beneficiaries

PERSON = "beneficiary_id"
ATTRIBUTES = ("gender", "race", "state_code", "total_chronic_conditions", "is_deceased")


def consolidated_claims(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """One row per claim of staged rows: repeats counted once, segments of a split claim added up.

    Rows equal in every column are repeats. Both steps aggregate before rows
    move, so a claim that was sent any number of times costs one row per task.
    """
    parts = ["claim_id", "claim_type", "claim_from_date"]

    def segments(staged: DataFrame) -> DataFrame:
        once = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("times_sent"))
        return once.select(PERSON, *parts, "claim_thru_date", "claim_payment_amount", "times_sent")

    claims = segments(inpatient).unionByName(segments(outpatient)).groupBy(PERSON, *parts).agg(
        F.max("claim_thru_date").alias("claim_thru_date"),
        F.count(F.lit(1)).alias("segments"),
        F.sum(F.col("times_sent") - 1).alias("repeated_rows"),
        F.sum("claim_payment_amount").cast(TOTAL).alias("claim_payment_amount"),
    )
    return claims.select(surrogate_key(*map(F.col, parts)).alias("claim_key"), PERSON, *parts, "claim_thru_date",
                         "segments", "repeated_rows", "claim_payment_amount")


def _episodes(stays: DataFrame, window_days: int) -> DataFrame:
    """``beneficiary_id, episodes``: each person's episodes, earliest first.

    Of the stays that begin on one day only the first can open an episode, so a
    person's stays are folded as one entry per day, however many there are.
    """
    opening = F.struct("claim_id", F.date_add("discharge_date", window_days).alias("episode_end"), "provider_id", "drg_code")
    days = stays.groupBy(PERSON, F.col("admission_date").alias("episode_start")).agg(F.min(opening).alias("stay"))
    by_person = days.groupBy(PERSON).agg(F.sort_array(F.collect_list(F.struct("episode_start", "stay.*"))).alias("days"))

    def fold(found, day):
        inside = day["episode_start"] <= F.try_element_at(found, F.lit(-1))["episode_end"]
        return F.when(F.coalesce(inside, F.lit(False)), found).otherwise(F.concat(found, F.array(day)))

    none = F.filter("days", lambda day: F.lit(False))
    return by_person.select(PERSON, F.aggregate("days", none, fold).alias("episodes"))


def inpatient_episode_costs(inpatient: DataFrame, outpatient: DataFrame, window_days: int = 90) -> DataFrame:
    """Claims and payments of each care episode: a hospital stay and the ``window_days`` after its discharge.

    A stay that begins within an earlier episode of the person is a readmission
    and does not extend it. Stays without both dates, or discharged before they
    began, are left out. Claims are summed per person and day before they meet
    the person's episodes.
    """
    stays = inpatient.groupBy(PERSON, "claim_id").agg(
        F.min("admission_date").alias("admission_date"), F.max("discharge_date").alias("discharge_date"),
        F.min("provider_id").alias("provider_id"), F.min("drg_code").alias("drg_code"),
    ).where("discharge_date >= admission_date")
    paid = lambda kind: F.sum(F.when(F.col("claim_type") == kind, F.col("claim_payment_amount")))
    claims = consolidated_claims(inpatient, outpatient).groupBy(PERSON, F.col("claim_from_date").alias("day")).agg(
        F.lit(0).cast("long").alias("stays"), F.count(F.lit(1)).alias("claims"),
        paid(INPATIENT).alias("inpatient"), paid(OUTPATIENT).alias("outpatient"))
    admissions = stays.groupBy(PERSON, F.col("admission_date").alias("day")).agg(F.count(F.lit(1)).alias("stays"))
    activity = claims.unionByName(admissions, allowMissingColumns=True)

    # Every episode has its opening stay among the admissions, so none is lost here.
    around = F.filter("episodes", lambda e: (e["episode_start"] <= F.col("day")) & (F.col("day") <= e["episode_end"]))
    placed = activity.join(_episodes(stays, window_days), PERSON).select(
        PERSON, F.explode(around).alias("episode"), "stays", "claims", "inpatient", "outpatient")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(TOTAL)
    costs = placed.groupBy(PERSON, "episode").agg(
        (F.sum("stays") - 1).alias("readmissions"), F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"),
        total("inpatient").alias("inpatient_payments"), total("outpatient").alias("outpatient_payments"))
    return costs.select(
        PERSON, "episode.claim_id", "episode.episode_start", "episode.episode_end", "episode.provider_id", "episode.drg_code",
        "readmissions", "claims", "inpatient_payments", "outpatient_payments",
        (F.col("inpatient_payments") + F.col("outpatient_payments")).cast(TOTAL).alias("total_payments"))


def attribute_versions(people: DataFrame, recency: str) -> DataFrame:
    """Dated versions of every person's attributes from raw yearly rows; the latest one is current.

    ``recency`` names the column with a row's year. Of several rows of one
    person and year, the one that staging prefers counts. Rows without a person
    or year are left out. Years with equal attributes in a row form one version.
    """
    year = F.col(recency).cast("int")
    rows = people.where(F.col(PERSON).isNotNull() & year.isNotNull())
    yearly = type_beneficiaries(keep_first_per_key(rows, [PERSON, recency], beneficiary_survivor_order()), recency)
    over_time = Window.partitionBy(PERSON).orderBy(year)
    state = F.struct(*ATTRIBUTES)
    changed = (~state.eqNullSafe(F.lag(state).over(over_time))).cast("int")
    numbered = yearly.select(PERSON, year.alias("year"), *ATTRIBUTES, changed.alias("changed"),
                             F.lead(year).over(over_time).isNull().alias("latest"))
    numbered = numbered.withColumn("version", F.sum("changed").over(Window.partitionBy(PERSON).orderBy("year")))
    return numbered.groupBy(PERSON, "version", *ATTRIBUTES).agg(
        F.min("year").alias("valid_from_year"), F.max("year").alias("valid_to_year"), F.max("latest").alias("is_current"),
    ).select(PERSON, "valid_from_year", "valid_to_year", "is_current", *ATTRIBUTES)
