"""Writers for a job's output tables, text files and reports."""

import json
import logging
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fishplate.runtime import storage
from fishplate.runtime.limits import collect_bounded
from fishplate.runtime.parallel import run_concurrently

MAX_REPORT_ROWS = 1000

NamedTables = Mapping[str, DataFrame]

log = logging.getLogger(__name__)
_stored_tables: WeakSet[DataFrame] = WeakSet()


def read_stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table written by a job and register it as a stored table."""
    df = spark.read.schema(schema).parquet(path)
    _stored_tables.add(df)
    return df


def is_stored_table(df: DataFrame) -> bool:
    """Return whether ``df`` came directly from ``read_stored_table``. Derived DataFrames do not count."""
    return df in _stored_tables


class Output:
    """A job's output directory, by default a new one in shared storage. Existing output is never overwritten."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder) if folder else storage.unique_shared_path(spark, "output")
        )

    def for_this_run(self) -> "Output":
        """Return a unique per-run subdirectory, for the reports of jobs that reuse the same output directory."""
        return self.subfolder(
            f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )

    def subfolder(self, name: str) -> "Output":
        return Output(self.spark, self.path(name))

    def path(self, name: str) -> str:
        return storage.join(self.folder, name)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet`` and read it back. The output directory can be used as another job's source."""
        path = self.path(f"{name}.parquet")
        df.write.parquet(path)
        log.info("wrote %s", path)
        return read_stored_table(self.spark, path, df.schema)

    def tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        return run_concurrently(
            self.spark,
            {name: partial(self.table, name, df) for name, df in tables.items()},
        )

    def save(
        self,
        tables: NamedTables | None = None,
        texts: NamedTables | None = None,
        reports: NamedTables | None = None,
    ) -> None:
        """Write tables, text files and reports concurrently."""
        writers = [(self.table, tables), (self.text, texts), (self.report, reports)]
        tasks = {
            name: partial(write, name, df)
            for write, dfs in writers
            for name, df in (dfs or {}).items()
        }
        run_concurrently(self.spark, tasks)

    def text(self, name: str, lines: DataFrame) -> None:
        """Write a single-column DataFrame as UTF-8 text files in the directory ``name``."""
        lines.write.text(self.path(name))
        log.info("wrote %s", self.path(name))

    def report(self, name: str, metrics: DataFrame) -> None:
        """Log a small DataFrame of metrics and write it to ``<name>.json`` as JSON Lines."""
        rows = collect_bounded(metrics, MAX_REPORT_ROWS, f"rows in the report {name}")
        text = "".join(
            json.dumps(row.asDict(), default=str, ensure_ascii=False) + "\n"
            for row in rows
        )
        storage.write_text(self.spark, self.path(f"{name}.json"), text)
        log.info("%s:\n%s", name, text.rstrip())
