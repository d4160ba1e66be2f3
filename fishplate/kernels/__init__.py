"""Executor-side helpers that process one workbook or one bounded-size batch of data within a task."""
