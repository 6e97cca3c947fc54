"""Runnable jobs: each reads the source tables from a folder, runs its plan,
loads the result with auditing where the job calls for it, and returns the
rows it produced as a DataFrame.

Every job takes ``(spark, source_dir, ...)`` with the run parameters as keyword
arguments. Targets, ledgers and logs live under the session's shared folder
(see ``wardstat.session.shared_root``).
"""
