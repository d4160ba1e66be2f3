"""Jobs that compose operators over the railroad tables.

Every job takes a SparkSession and a ``source`` (see ``fishplate.sources.tables``) and returns its main result as a
DataFrame. Jobs that also write tables or reports take an ``output_dir``. In all jobs, strings are trimmed of
Unicode whitespace and compared case-sensitively, and records are not deduplicated.
"""
