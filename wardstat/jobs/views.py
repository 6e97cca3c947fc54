"""SQL access to what the jobs have loaded: one temporary view per target table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wardstat.jobs.store import Store
from wardstat.schemas import OUTPUT_DDL

# View name -> (folder under the store, declared schema).
TARGETS = {
    **{name: (f"targets/{name}", OUTPUT_DDL[name]) for name in (
        "daily_outpatient_visits", "daily_prescriptions", "daily_lab_tests", "daily_admissions_discharges",
        "daily_billing_by_mode", "average_bill_by_mode", "daily_health_exchange", "monthly_average_visits",
        "monthly_lab_test_counts", "outpatient_visit_history",
    )},
    "users": ("targets/users", OUTPUT_DDL["user_profiles"] + ", batch string"),
    "users_quarantine": ("targets/users_quarantine", OUTPUT_DDL["user_payload_rejects"] + ", batch string"),
    "ledger": ("audit/ledger", OUTPUT_DDL["ledger"]),
    "success_log": ("audit/success_log", OUTPUT_DDL["success_log"]),
    "failure_log": ("audit/failure_log", OUTPUT_DDL["failure_log"]),
    "alert_outbox": ("audit/alert_outbox", OUTPUT_DDL["alert_outbox"]),
}


def register_targets(spark: SparkSession, root: str | None = None, prefix: str = "") -> list[str]:
    """Create or replace a temporary view for every target that exists; returns the view names."""
    store = Store.of(spark, root)
    made = []
    for name, (folder, ddl) in TARGETS.items():
        path = f"{store.root}/{folder}"
        try:
            df = spark.read.schema(ddl).option("basePath", path).parquet(path)
        except AnalysisException:
            continue
        df.createOrReplaceTempView(prefix + name)
        made.append(prefix + name)
    return made
