"""Helpers that run inside a Spark task, on a size-bounded chunk of texts or group of rows."""
