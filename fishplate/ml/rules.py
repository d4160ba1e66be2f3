"""Export the rules of a saved decision tree as a DataFrame or as text."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fishplate.ml.features import Encoder
from fishplate.runtime import storage
from fishplate.runtime.limits import collect_bounded

MAX_NODES = 2**16
RULES_SCHEMA = (
    "node_id int, feature string, threshold double, categories array<string>, "
    "n_rows bigint, prediction string, gini double"
)


class Rule(NamedTuple):
    """A tree node. Node i routes values <= ``threshold``, or in ``categories``, to node 2i and the rest to 2i + 1.

    Unseen categories follow the same branch as the most frequent category.
    """

    node_id: int
    feature: str | None
    threshold: float | None
    categories: list[str] | None
    n_rows: int
    prediction: str
    gini: float


def read_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Read the nodes of the tree that ``mllib.save_tree`` wrote to ``path``, in pre-order."""
    encoder = Encoder.load(spark, path)
    if not encoder.labels:
        return []
    nodes_df = spark.read.parquet(storage.join(path, "tree", "data"))
    nodes = {
        node.id: node for node in collect_bounded(nodes_df, MAX_NODES, "tree nodes")
    }

    def walk(mllib_id: int, node_id: int) -> Iterator[Rule]:
        node = nodes[mllib_id]
        node_stats = (
            round(sum(node.impurityStats)),
            encoder.labels[int(node.prediction)],
            max(node.impurity, 0.0),
        )
        if node.leftChild < 0:
            yield Rule(node_id, None, None, None, *node_stats)
            return
        feature = encoder.features.names[node.split.featureIndex]
        split_values = node.split.leftCategoriesOrThreshold
        if feature in encoder.categories:
            categories = encoder.categories[feature]
            yield Rule(
                node_id,
                feature,
                None,
                sorted(categories[int(code)] for code in split_values),
                *node_stats,
            )
        else:
            yield Rule(node_id, feature, split_values[0], None, *node_stats)
        yield from walk(node.leftChild, 2 * node_id)
        yield from walk(node.rightChild, 2 * node_id + 1)

    return list(walk(0, 1))


def rules_to_dataframe(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    return storage.create_local_df(spark, rules, RULES_SCHEMA)


def format_rules(rules: list[Rule]) -> str:
    """Format the rules as an indented tree, with each branch nested under its split condition."""
    lines = []
    for rule in rules:
        branch_prefix = (
            "" if rule.node_id == 1 else "no: " if rule.node_id % 2 else "yes: "
        )
        if rule.feature is None:
            description = f"predict {rule.prediction}"
        elif rule.categories is None:
            description = f"{rule.feature} <= {rule.threshold}?"
        else:
            description = f"{rule.feature} in {rule.categories}?"
        indent = "  " * (rule.node_id.bit_length() - 1)
        lines.append(
            f"{indent}{branch_prefix}{description} ({rule.n_rows} rows, gini {rule.gini:.3f})\n"
        )
    return "".join(lines)
