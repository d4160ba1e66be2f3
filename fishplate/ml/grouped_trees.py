"""One Gini decision tree per group, for any number of groups of any size, all fitted in shared passes.

Follows Panda et al., "PLANET" (VLDB 2009). A node with more rows than fit in a task is split using
label counts aggregated by Spark, with one pass per level for all such nodes of all trees. Once a
node's rows fit in a task, its whole subtree is grown there. Both code paths use the same bins and counts,
so they produce the same tree.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fishplate.kernels.arrays import to_matrix
from fishplate.kernels.forest import NODE_SCHEMA, Forest, bin_features
from fishplate.kernels.gini import GiniSplitter
from fishplate.ml.bins import MAX_BINS, binned_values, find_bin_edges
from fishplate.ml.classifier import Classifier
from fishplate.ml.features import Encoder
from fishplate.ml.level_trees import grow_level_wise
from fishplate.ml.mllib import TREE_DEPTH
from fishplate.ml.tree_sets import NODES, TreeSet
from fishplate.operators.cleaning import is_complete
from fishplate.operators.joins import TILE_KEYS, Lookup, tile, union_all
from fishplate.runtime import limits
from fishplate.runtime.parallel import group_for_udf, compute_group_size_stats
from fishplate.runtime.storage import checkpoint_as_parquet

NODE_KEY_COLUMNS = ["tree", "node"]


class GroupedTrees(Classifier):
    """Scores each row with its group's tree. Rows with no matching tree or a missing feature get null scores."""

    def __init__(self, trees: TreeSet, by: Sequence[str]):
        super().__init__(trees.encoder)
        self.by = list(by)
        self.nodes = Lookup.of(trees.nodes)
        self.trees = TreeSet(trees.encoder, trees.cuts, self.nodes.table)

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add ``scores``. Ship the trees in a UDF if they are small, otherwise cogroup rows and trees in one shuffle."""
        tree_name = F.when(
            is_complete(df, [*self.by, *self.encoder.features.names]),
            _tree_name(self.by),
        )
        values = F.array(*self.encoder.values())
        bin_edges = self.trees.cuts
        if not self.nodes.is_small:
            return self._score_in_groups(df, tree_name, values)
        forest = Forest(self.nodes.table.toArrow())

        @F.arrow_udf("array<double>")
        def score_batch(tree_names: pa.Array, feature_vectors: pa.Array) -> pa.Array:
            return forest.scores_of(
                tree_names, bin_features(to_matrix(feature_vectors), bin_edges)
            )

        return df.withColumn("scores", score_batch(tree_name, values))

    def _score_in_groups(
        self, df: DataFrame, tree_name: Column, values: Column
    ) -> DataFrame:
        bin_edges, columns = self.trees.cuts, df.columns

        def score_group(rows: pa.Table, tree_table: pa.Table) -> pa.Table:
            forest = Forest(
                pa.Table.from_struct_array(
                    tree_table["nodes"].combine_chunks().flatten()
                )
            )
            scores = pa.array([], NODE_SCHEMA.field("scores").type)
            if len(rows):
                binned = bin_features(to_matrix(rows["_values"]), bin_edges)
                scores = forest.scores_of(rows["_tree"].combine_chunks(), binned)
            return rows.select(columns).append_column("scores", scores)

        row_hash = F.xxhash64(F.spark_partition_id(), F.struct("*").cast("string"))
        keyed_rows = df.withColumns(
            {
                "_tree": F.coalesce(tree_name, F.lit("")),
                "_values": values,
                "_row_hash": row_hash,
            }
        )
        packed_trees = self.nodes.table.groupBy(F.col("tree").alias("_tree")).agg(
            F.collect_list(F.struct(*NODE_SCHEMA.names)).alias("nodes"),
            F.lit(0).alias("_row_hash"),
        )
        keyed_rows, packed_trees = (
            side.groupBy("_tree", *TILE_KEYS)
            for side in tile(keyed_rows, packed_trees, ["_tree"], "_row_hash")
        )
        return keyed_rows.cogroup(packed_trees).applyInArrow(
            score_group, StructType([*df.schema, NODES["scores"]])
        )


def grouped_trees(
    train: DataFrame,
    encoder: Encoder,
    by: Sequence[str],
    max_depth: int = TREE_DEPTH,
    max_bins: int = MAX_BINS,
) -> GroupedTrees:
    """Fit one tree per distinct value of the ``by`` columns, using only that group's rows.

    All trees share the same ``max_bins`` bins for each numeric feature. If ``by`` is empty, a single tree is
    grown entirely from aggregated counts, so that no task receives the whole table.
    """
    bin_edges = find_bin_edges(train, encoder, max_bins)
    if not by:
        return GroupedTrees(
            grow_level_wise(
                train, encoder, bin_edges, {"{}": range(len(encoder.labels))}, max_depth
            ),
            by,
        )

    splitter = GiniSplitter(len(bin_edges), len(encoder.labels), max_depth)
    encoded = {
        "tree": _tree_name(by),
        "values": binned_values(encoder, bin_edges),
        "label_code": encoder.label_code(),
    }
    points = train.select(
        *(column.alias(name) for name, column in encoded.items()),
        F.lit(1).alias("weight"),
    )
    size_stats = compute_group_size_stats(train, by)
    if size_stats.exceed_a_task:
        # Pre-aggregate so that the cost of later passes is bounded by the number of bin combinations, not rows.
        points = checkpoint_as_parquet(
            points.groupBy(*encoded).agg(F.count("*").alias("weight"))
        )
    points = points.withColumn("node", F.lit(1))
    upper_levels = []
    while size_stats.exceed_a_task:
        oversized_nodes = Lookup.of(_find_oversized_nodes(points))
        if oversized_nodes.table.isEmpty():
            break
        level_nodes = _split_from_histograms(
            oversized_nodes.join_onto(points, NODE_KEY_COLUMNS, "semi"), splitter
        )
        splits, leaves = Lookup.parts(
            level_nodes, [F.isnotnull("feature"), F.isnull("feature")]
        )
        upper_levels += [splits.table, leaves.table]
        points = _route_to_children(
            leaves.join_onto(points, NODE_KEY_COLUMNS, "anti"), splits
        )
    subtrees = _grow_subtrees(points, size_stats.total, splitter)
    return GroupedTrees(
        TreeSet(encoder, bin_edges, union_all([*upper_levels, subtrees])), by
    )


def _tree_name(by: Sequence[str]) -> Column:
    return F.to_json(F.struct(*by))


def _find_oversized_nodes(points: DataFrame) -> DataFrame:
    node_sizes = points.groupBy(*NODE_KEY_COLUMNS).count()
    return node_sizes.filter(
        F.col("count") > limits.rows_per_task(points.sparkSession)
    ).drop("count")


def _route_to_children(points: DataFrame, splits: Lookup) -> DataFrame:
    """Route each point whose node is in ``splits`` to that node's left or right child."""
    goes_left = "coalesce(values[feature] <= threshold, array_contains(left_codes, values[feature]))"
    child = F.expr(f"coalesce(2 * node + int(NOT {goes_left}), node)")
    routed = (
        splits.join_onto(points, NODE_KEY_COLUMNS)
        .withColumn("node", child)
        .select(*points.columns)
    )
    return routed if splits.is_small else checkpoint_as_parquet(routed)


def _split_from_histograms(points: DataFrame, splitter: GiniSplitter) -> DataFrame:
    """Choose each node's split from its counts per feature, bin and label. Tasks receive only these counts."""

    def choose_split(counts: pa.Table) -> pa.Table:
        feature, *columns = (
            counts[name].to_numpy()
            for name in ("feature", "value", "label_code", "weight")
        )
        histograms = [
            tuple(column[feature == index] for column in columns)
            for index in range(feature.max() + 1)
        ]
        return _to_node_table(
            counts, [splitter.decide(counts["node"][0].as_py(), histograms)]
        )

    exploded = points.select("*", F.posexplode("values").alias("feature", "value"))
    counts = exploded.groupBy(*NODE_KEY_COLUMNS, "feature", "value", "label_code").agg(
        F.sum("weight").alias("weight")
    )
    return counts.groupBy(*NODE_KEY_COLUMNS).applyInArrow(choose_split, NODES)


def _grow_subtrees(
    points: DataFrame, n_points: int, splitter: GiniSplitter
) -> DataFrame:
    def grow_subtree(rows: pa.Table) -> pa.Table:
        columns = (
            to_matrix(rows["values"]),
            rows["label_code"].to_numpy(),
            rows["weight"].to_numpy(),
        )
        return _to_node_table(
            rows, list(splitter.grow(rows["node"][0].as_py(), *columns))
        )

    return group_for_udf(points, NODE_KEY_COLUMNS, n_points).applyInArrow(
        grow_subtree, NODES
    )


def _to_node_table(rows: pa.Table, nodes: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(nodes, NODE_SCHEMA).set_column(
        0, "tree", rows["tree"].take([0] * len(nodes))
    )
