"""wardstat: hospital operations reporting on Apache Spark.

Daily and monthly activity reports (visits, prescriptions, lab tests,
admissions, billing, health-exchange callbacks), user-profile JSON ingest,
and audited loads with row-count ledgers, outcome logs and alert records,
all expressed as DataFrame plans so Catalyst and the cluster do the work.
"""

from wardstat.context import RunContext

__all__ = ["RunContext"]
