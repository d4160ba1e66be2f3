"""Connected components for graphs whose components are mostly small or star-shaped."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.llm.steps import num_partitions_for, stored, partition_by_group
from fishplate.operators.components import connected_components
from fishplate.runtime.limits import rows_per_task


def find_connected_components(links: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to the lowest id in its component, omitting the roots themselves.

    Bounded-size partitions are first contracted to stars locally, then merged across partitions by star joins.
    """
    n_partitions = num_partitions_for(links.count(), rows_per_task(links.sparkSession))
    bucketed_df = links.withColumn(
        "part", F.pmod(F.xxhash64("node", "root"), F.lit(n_partitions)).cast("int")
    )
    stars_df = partition_by_group(bucketed_df, "part", n_partitions).applyInArrow(
        _contract_to_stars, "node long, root long"
    )
    return stored(stars_df) if n_partitions == 1 else connected_components(stars_df)


def _contract_to_stars(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    is_non_root = nodes != nodes[parents]
    return pa.table({"node": nodes[is_non_root], "root": nodes[parents[is_non_root]]})
