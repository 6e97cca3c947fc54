"""Reports from the JSON documents of prescriptions: drugs and diagnoses.

Documents are read as variants, which keep the type of each value: a code or name must be text and
a number of days must be an integer, without guessing from how they print.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.json import is_json_object
from wardstat.operators.relational import tasks_for

#: The baseline of a day: this many days before it, to that many.
BASELINE_DAYS = (9, 3)

#: The longest course of a drug that is believed, in days.
LONGEST_COURSE = 366


def saved_prescriptions(prescriptions: DataFrame) -> DataFrame:
    """Valid, deliberately saved prescriptions of a known facility."""
    return prescriptions.where("is_valid = 1 AND is_autosave = 0 AND facility_id IS NOT NULL")


def _entries(document: str, name: str) -> Column:
    """The list of a document under a key; NULL if there is none."""
    return F.try_variant_get(F.try_parse_json(F.col(document)), f"$.{name}", "array<variant>")


def _value(entry: Column, key: str, kind: str, type_name: str) -> Column:
    """A value of an entry if it is stored as ``kind``, else NULL."""
    found = F.try_variant_get(entry, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(found) == kind, F.try_variant_get(entry, f"$.{key}", type_name))


def readable_prescriptions(prescriptions: DataFrame) -> DataFrame:
    """Saved prescriptions of a known patient whose document can be read."""
    return saved_prescriptions(prescriptions).where(F.col("patient_id").isNotNull() & is_json_object("ehr_json"))


def diagnosis_codes(document: str) -> Column:
    """The different diagnosis codes of a document; entries without a text code give one NULL."""
    return F.array_distinct(F.transform(_entries(document, "diagnosis"), lambda d: _value(d, "code", "STRING", "string")))


def monthly_drug_usage(prescriptions: DataFrame) -> DataFrame:
    """Per facility, month and drug name: prescriptions that list it, their patients, and the days of treatment.

    Each document is summed up by itself first, so a repeated copy of a prescription can be told
    from a drug that one prescription lists twice.
    """
    readable = saved_prescriptions(prescriptions).where(is_json_object("ehr_json"))
    drugs = F.transform(_entries("ehr_json", "drugs"), lambda d: F.struct(
        _value(d, "name", "STRING", "string").alias("name"), F.coalesce(_value(d, "days", "BIGINT", "bigint"), F.lit(0)).alias("days")))
    listed = readable.select("rx_id", "facility_id", "patient_id", F.trunc(F.to_date("entry_ts"), "month").alias("month"), drugs.alias("drugs"))
    days = lambda name: F.aggregate("drugs", F.lit(0).cast("bigint"), lambda total, d: total + F.when(d["name"] == name, d["days"]).otherwise(0))
    names = F.array_distinct(F.filter(F.transform("drugs", lambda d: d["name"]), lambda name: name.isNotNull()))
    each = listed.select("rx_id", "facility_id", "patient_id", "month", F.explode(F.transform(names, lambda n: F.struct(n.alias("name"), days(n).alias("days")))).alias("drug"))
    once = each.groupBy("rx_id", "facility_id", "month", F.col("drug.name").alias("drug_name")).agg(
        F.max("patient_id").alias("patient_id"), F.max("drug.days").alias("days"))
    by_patient = once.groupBy("facility_id", "month", "drug_name", "patient_id").agg(F.count(F.lit(1)).alias("prescriptions"), F.sum("days").alias("days"))
    return by_patient.groupBy("facility_id", F.year("month").alias("year"), F.month("month").alias("month"), "drug_name").agg(
        F.sum("prescriptions").alias("prescription_count"), F.count("patient_id").alias("patient_count"), F.sum("days").alias("treatment_days"))


def unreadable_prescriptions(prescriptions: DataFrame) -> DataFrame:
    """Countable prescriptions whose document is missing or no JSON object, each once."""
    return saved_prescriptions(prescriptions).where(~is_json_object("ehr_json")).dropDuplicates(["rx_id"])


def overlapping_drug_courses(prescriptions: DataFrame) -> DataFrame:
    """Unbroken runs of dates on which a patient holds one drug from two or more hospitals.

    A drug entry with a text name and 1 to 366 whole days covers that many dates, from the
    prescription's on; other entries are skipped. Courses of one hospital that touch or overlap are one
    stretch. Only the dates on which stretches begin and end are compared, so long courses bring no
    more rows than short ones.
    """
    readable = readable_prescriptions(prescriptions)
    drugs = F.transform(_entries("ehr_json", "drugs"), lambda d: F.struct(
        _value(d, "name", "STRING", "string").alias("drug_name"), _value(d, "days", "BIGINT", "bigint").alias("days")))
    courses = readable.select("patient_id", "facility_id", F.to_date("entry_ts").alias("first"), F.inline(drugs))
    courses = courses.where(f"drug_name IS NOT NULL AND days BETWEEN 1 AND {LONGEST_COURSE}")
    drug = ["patient_id", "drug_name"]
    courses = courses.repartition(tasks_for(prescriptions), *drug).groupBy(*drug, "facility_id", "first").agg(F.max("days").cast("int").alias("days"))
    # ``free`` is the first date that no course so far covers; a later course begins a new stretch.
    of_hospital = Window.partitionBy(*drug, "facility_id").orderBy("first")
    free = F.max(F.date_add("first", F.col("days"))).over(of_hospital.rowsBetween(Window.unboundedPreceding, -1))
    courses = courses.withColumn("free", free).withColumn("is_last", F.lead("first").over(of_hospital).isNull())
    begins = F.col("free").isNull() | (F.col("first") > F.col("free"))
    change = lambda when, day, hospitals, free: F.when(when, F.struct(day.alias("day"), F.lit(hospitals).alias("change"), free.alias("free")))
    none = F.lit(None).cast("date")
    changes = F.array_compact(F.array(
        change(begins, F.col("first"), 1, F.col("free")),
        change(begins & F.col("free").isNotNull(), F.col("free"), -1, none),
        change(F.col("is_last"), F.greatest("free", F.date_add("first", F.col("days"))), -1, none)))
    by_date = Window.partitionBy(*drug).orderBy(F.unix_date("day"))
    held = courses.select(*drug, F.inline(changes)).withColumns({
        "before": F.coalesce(F.sum("change").over(by_date.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "hospitals": F.sum("change").over(by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow))})
    start = F.max(F.expr("CASE WHEN before < 2 AND hospitals >= 2 THEN day END")).over(by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    doubled = held.withColumn("overlap_start", start).where("before >= 2 OR hospitals >= 2")
    # A hospital that joins later counts if its stretch before ended before the run.
    joins = F.expr("change = 1 AND hospitals >= 2 AND day > overlap_start AND (free IS NULL OR free <= overlap_start)")
    runs = doubled.groupBy(*drug, "overlap_start").agg(
        F.date_sub(F.max(F.expr("CASE WHEN hospitals < 2 THEN day END")), 1).alias("overlap_end"),
        (F.max(F.expr("CASE WHEN day = overlap_start THEN hospitals END")) + F.count_if(joins)).alias("hospital_count"))
    days = (F.datediff("overlap_end", "overlap_start") + 1).cast("bigint")
    return runs.select(*drug, "overlap_start", "overlap_end", days.alias("overlap_days"), "hospital_count")


def diagnosis_surge_alerts(prescriptions: DataFrame, first_day: dt.date | None, min_cases: int = 3) -> DataFrame:
    """Patients per facility, day and diagnosis code, beside the mean of an earlier week, and whether they stand out.

    The baseline is taken over dates, so days without a case count as zero. An alert needs ``min_cases`` and
    more than the mean plus three sample standard deviations. Where the baseline would begin before
    ``first_day``, the first one on record, there is no mean and no alert.
    """
    cases = readable_prescriptions(prescriptions).select(
        "facility_id", "patient_id", F.to_date("entry_ts").alias("report_date"), F.explode(diagnosis_codes("ehr_json")).alias("diagnosis_code"))
    keys = ["facility_id", "report_date", "diagnosis_code"]
    cases = cases.where("diagnosis_code IS NOT NULL").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("case_count"))
    first, last = BASELINE_DAYS
    length = first - last + 1
    number = F.datediff("report_date", F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("facility_id", "diagnosis_code").orderBy(number).rangeBetween(-first, -last)
    total, squares = F.coalesce(F.sum("case_count").over(week), F.lit(0)), F.coalesce(F.sum(F.col("case_count") * F.col("case_count")).over(week), F.lit(0))
    found = cases.withColumn("total", total).withColumn("squares", squares)
    complete = F.date_sub("report_date", first) >= F.lit(first_day).cast("date")
    # count > mean + 3 * deviation, in whole numbers: (7 c - s)^2 * 6 > 9 * 7 * (7 q - s^2)
    above = length * F.col("case_count") - F.col("total")
    spread = length * F.col("squares") - F.col("total") * F.col("total")
    stands_out = (above > 0) & (above * above * (length - 1) > 9 * length * spread)
    alert = F.coalesce(complete, F.lit(False)) & (F.col("case_count") >= min_cases) & stands_out
    return found.select(*keys, "case_count", F.when(complete, F.col("total") / length).alias("baseline_mean"), alert.alias("alert"))
