"""Reports that follow patients across all hospitals: care episodes, and moves from one hospital to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.operators.relational import tasks_for


def patient_care_episodes(
    episodes: DataFrame, prescriptions: DataFrame, requisitions: DataFrame, admissions: DataFrame, max_gap: int = 30
) -> DataFrame:
    """Each patient's visits, prescriptions, lab tests and stays, joined while the dates they cover are near each other.

    A step of more than ``max_gap`` days between covered dates begins the next care episode. A stay covers all its
    dates; without a sound discharge, only that of admission. Copies of a row count once. Contacts are
    counted per patient, hospital and dates before they meet by patient, so a patient with very many
    contacts brings few rows.
    """
    if max_gap < 1:
        raise ValueError("max_gap must be at least 1 day")
    day = F.to_date("entry_ts")
    sources = {
        "visit_count": (episodes, ["episode_no"], day, day),
        "prescription_count": (prescriptions.where("is_autosave = 0"), ["rx_id"], day, day),
        "requisition_count": (requisitions, ["req_no"], day, day),
        "stay_count": (admissions, admissions.columns, F.to_date("admit_ts"),
                       F.greatest(F.to_date("admit_ts"), F.to_date("discharge_ts"))),
    }
    contacts, tasks = None, tasks_for(episodes, prescriptions, requisitions, admissions)
    for measure, (rows, identity, first, last) in sources.items():
        once = rows.where("is_valid = 1 AND patient_id IS NOT NULL").repartition(tasks, *identity).dropDuplicates(identity)
        part = once.select("patient_id", "facility_id", first.alias("first"), last.alias("last"),
                           *(F.lit(int(name == measure)).alias(name) for name in sources))
        contacts = part if contacts is None else contacts.unionAll(part)
    counts = [F.sum(name).alias(name) for name in sources]
    spans = contacts.repartition(tasks, "patient_id", "facility_id", "first").groupBy("patient_id", "facility_id", "first", "last").agg(*counts)
    spans = spans.repartition(tasks, "patient_id")
    by_date = Window.partitionBy("patient_id").orderBy("first")
    covered = F.max("last").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("first", covered) > max_gap, F.lit(True)).cast("int")
    numbered = spans.withColumn("begins", begins).withColumn("number", F.sum("begins").over(by_date))
    return numbered.groupBy("patient_id", "number").agg(
        F.min("first").alias("start_date"), F.max("last").alias("end_date"), *counts,
        F.size(F.collect_set("facility_id")).cast("bigint").alias("hospital_count")).drop("number")


def patient_flows_between_hospitals(episodes: DataFrame, admissions: DataFrame, window_days: int = 30) -> DataFrame:
    """For every two hospitals, how many patients of the first turn up at the second within ``window_days`` after.

    ``admitted_count`` are those admitted there on such a later date. Dates of a patient at one hospital that lie at most
    ``window_days`` apart are one spell, after which the window ends as long after its last date. Each two
    hospitals of a patient are compared once by spells, however often the patient went there.
    """
    known = "is_valid = 1 AND facility_id IS NOT NULL AND patient_id IS NOT NULL"
    contact = lambda rows, ts, admitted: rows.where(known).select(
        "patient_id", "facility_id", F.unix_date(F.to_date(ts)).alias("day"), F.lit(admitted).alias("admitted"))
    contacts = contact(episodes, "entry_ts", False).unionAll(contact(admissions, "admit_ts", True))
    tasks = tasks_for(episodes, admissions)
    visits = contacts.repartition(tasks, "patient_id", "facility_id").groupBy("patient_id", "facility_id", "day").agg(F.max("admitted").alias("admitted"))
    seen = visits.groupBy("patient_id", "facility_id").agg(
        F.array_sort(F.collect_list("day")).alias("days"), F.collect_list(F.when(F.col("admitted"), F.col("day"))).alias("admissions"))
    spells = F.arrays_zip(
        F.expr(f"filter(days, (day, i) -> i = 0 OR day > days[i - 1] + {window_days})").alias("first"),
        F.expr(f"filter(days, (day, i) -> i = size(days) - 1 OR days[i + 1] > day + {window_days})").alias("last"))
    hospital = F.struct("facility_id", "days", "admissions", spells.alias("spells"))
    patients = seen.repartition(tasks, "patient_id").groupBy("patient_id").agg(F.collect_list(hospital).alias("hospitals"))
    follows = lambda days: f"exists(a.spells, spell -> exists(b.{days}, day -> day > spell.first AND day <= spell.last + {window_days}))"
    moves = patients.select(F.inline(F.expr(f"""flatten(transform(hospitals, a -> transform(
        filter(hospitals, b -> a.facility_id <> b.facility_id AND {follows("days")}),
        b -> struct(a.facility_id AS from_facility_id, b.facility_id AS to_facility_id, {follows("admissions")} AS admitted))))""")))
    return moves.groupBy("from_facility_id", "to_facility_id").agg(
        F.count(F.lit(1)).alias("patient_count"), F.count_if("admitted").alias("admitted_count"))
