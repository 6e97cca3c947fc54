"""Diagnoses for research, without the identity of patients."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.plans.documents import diagnosis_codes, readable_prescriptions


def pseudonym(patient_id: Column, secret: str) -> Column:
    """A patient's key under a secret: HMAC-SHA-256 of the id, as hex text.

    The secret travels inside the function and not as a literal, because literals appear in query plans and
    with them in event logs. Whoever knows a short secret's form can try them all, so use a long random one.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def patient_key(ids: pd.Series) -> pd.Series:
        return ids.map(lambda number: hmac.new(key, str(number).encode(), hashlib.sha256).hexdigest())

    return patient_key(patient_id.cast("string"))


def research_release(prescriptions: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Different diagnoses per patient, hospital and quarter, where at least ``k`` patients share them.

    Rarer combinations are withheld, as they could point to a person. Rows are dealt and sorted by
    ``patient_key``, so that their place in a file says nothing about the id either.
    """
    group = ["facility_id", "quarter", "diagnosis_code"]
    cases = readable_prescriptions(prescriptions).select(
        "patient_id", "facility_id", F.trunc(F.to_date("entry_ts"), "quarter").alias("quarter"),
        F.explode(diagnosis_codes("ehr_json")).alias("diagnosis_code"))
    cases = cases.where("diagnosis_code IS NOT NULL").distinct()
    common = cases.groupBy(*group).agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= k)
    released = cases.join(common, group, "left_semi")
    released = released.select(pseudonym(F.col("patient_id"), secret).alias("patient_key"), *group)
    return released.repartition("patient_key").sortWithinPartitions("patient_key", *group)
