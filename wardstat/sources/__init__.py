"""Readers: Parquet source tables, staged CSV, landed JSON payloads, JDBC."""
