"""Readers and writers for Parquet tables, staged CSV, workbooks, LIBSVM data and job outputs."""
