"""Declared schemas of the source tables and of every report target.

Everything is bound by column name; staged text files are read back with these
types instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_DDL = {
    "facilities": "facility_id bigint, facility_name string, is_valid int",
    "lab_tests": "test_code bigint, test_name string, is_valid int",
    "payment_modes": "mode_id bigint, mode_name string, is_valid int",
    "episodes": "episode_no bigint, facility_id bigint, patient_id bigint, entry_ts timestamp_ntz, "
    "is_valid int, recorded_ts timestamp_ntz",
    "prescriptions": "rx_id bigint, facility_id bigint, patient_id bigint, entry_ts timestamp_ntz, "
    "is_valid int, is_autosave int, ehr_json string, recorded_ts timestamp_ntz",
    "lab_requisitions": "req_no bigint, facility_id bigint, patient_id bigint, test_code bigint, "
    "entry_ts timestamp_ntz, is_valid int",
    "admissions": "admission_no bigint, facility_id bigint, patient_id bigint, admit_ts timestamp_ntz, "
    "discharge_ts timestamp_ntz, status_code int, is_valid int",
    "payments": "receipt_no bigint, facility_id bigint, receipt_ts timestamp_ntz, amount decimal(18,2), "
    "mode_id bigint, payment_status int, is_valid int, recorded_ts timestamp_ntz",
    "care_context_log": "log_id bigint, facility_code string, entry_ts timestamp_ntz, api_key string, "
    "status string, response_body string, is_valid int",
    "profile_share_log": "log_id bigint, facility_code string, entry_ts timestamp_ntz, api_key string, "
    "status string, request_body string",
    "user_payloads": "payload_id bigint, landed_ts timestamp_ntz, body string",
    "task_runs": "run_id bigint, job_id string, task_id string, run_ts timestamp_ntz, error string, "
    "retries int, retry_delay_s int, facility_name string, source_rows bigint, destination_rows bigint",
}

OUTPUT_DDL = {
    "daily_outpatient_visits": "report_date date, facility_id bigint, facility_name string, visit_count bigint",
    "outpatient_visit_history": "report_date date, facility_id bigint, visit_count bigint, loaded_at timestamp_ntz",
    "monthly_average_visits": "year int, month int, facility_id bigint, average_visits int, run_ts timestamp_ntz",
    "daily_prescriptions": "report_date date, facility_id bigint, prescription_count bigint",
    "daily_lab_tests": "report_date date, facility_id bigint, test_code bigint, test_name string, test_count bigint",
    "monthly_lab_test_counts": "year int, month int, facility_id bigint, test_code bigint, test_name string, "
    "test_count bigint",
    "daily_admissions_discharges": "report_date date, facility_id bigint, admission_count bigint, "
    "discharge_count bigint",
    "daily_billing_by_mode": "report_date date, facility_id bigint, mode_name string, total_amount decimal(28,2)",
    "average_bill_by_mode": "report_date date, facility_id bigint, mode_name string, average_amount bigint, "
    "year int, month int",
    "daily_health_exchange": "report_date date, facility_code string, record_count bigint, token_count bigint",
    "user_profiles": "payload_id bigint, first_name string, last_name string, country string, username string, "
    "email string, loaded_at timestamp_ntz",
    "user_profiles_with_password": "payload_id bigint, first_name string, last_name string, country string, "
    "username string, password string, email string, loaded_at timestamp_ntz",
    "user_payload_rejects": "payload_id bigint, landed_ts timestamp_ntz, reason string",
    "ledger": "job_id string, run_date date, source_rows bigint, destination_rows bigint",
    "reconciliation": "job_id string, run_date date, source_rows bigint, destination_rows bigint, matched boolean",
    "success_log": "run_id bigint, job_id string, task_id string, run_ts timestamp_ntz, message string, "
    "facility_name string",
    "failure_log": "run_id bigint, job_id string, task_id string, run_ts timestamp_ntz, message string, "
    "facility_name string, retry_count int",
    "alert_outbox": "run_id bigint, job_id string, task_id string, run_ts timestamp_ntz, subject string, "
    "html_body string",
}


def struct(ddl: str) -> T.StructType:
    """StructType of a DDL column list."""
    return T.StructType.fromDDL(ddl)


def source_schema(name: str) -> T.StructType:
    return struct(SOURCE_DDL[name])


def output_schema(name: str) -> T.StructType:
    return struct(OUTPUT_DDL[name])


def output_columns(name: str) -> list[str]:
    """Column names of an output schema, in order."""
    return output_schema(name).fieldNames()
