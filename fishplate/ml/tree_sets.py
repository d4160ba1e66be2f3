"""A set of named trees with shared features, stored as a DataFrame of nodes that can be saved and loaded."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from fishplate.kernels.forest import NODE_SCHEMA, BinEdges
from fishplate.ml.features import Encoder
from fishplate.runtime import storage

NODES = from_arrow_schema(NODE_SCHEMA)


@dataclass(frozen=True)
class TreeSet:
    encoder: Encoder
    cuts: BinEdges
    nodes: DataFrame

    def save(self, path: str) -> None:
        """Save the nodes and bin edges, then the encoder, which is written last to act as the completion marker."""
        spark = self.nodes.sparkSession
        self.nodes.write.parquet(storage.join(path, "nodes"))
        storage.write_text(
            spark, storage.join(path, "cuts.json"), json.dumps(self.cuts)
        )
        self.encoder.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeSet":
        encoder = Encoder.load(spark, path)
        cuts = json.loads(storage.read_text(spark, storage.join(path, "cuts.json")))
        return cls(
            encoder, cuts, spark.read.schema(NODES).parquet(storage.join(path, "nodes"))
        )
