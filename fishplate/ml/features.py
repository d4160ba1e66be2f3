"""Feature sets, and index encoding of labels and categorical features."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.functions.cells import identifier, string_array_sql
from fishplate.operators.counting import count_by
from fishplate.operators.profiling import melt
from fishplate.runtime import limits, storage

# Lists up to this length use a linear search in generated code; longer ones use a hash table lookup.
MAX_SEARCHED_VALUES = 256


@dataclass(frozen=True)
class Features:
    """A model's input columns: ordered numeric features and unordered string categorical features."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


@dataclass(frozen=True)
class Encoder:
    """Encodes labels in code point order and categories by descending frequency in the training data.

    A category not seen in training is encoded as the most frequent one.
    """

    features: Features
    label: str
    labels: Sequence[str]
    categories: dict[str, Sequence[str]]

    @classmethod
    def fit(cls, train: DataFrame, features: Features, label: str) -> "Encoder":
        columns = [label, *features.categorical]
        counts = count_by(melt(train, columns).dropna(), "column_name", "cell_value")
        max_labels = limits.max_labels(train.sparkSession)
        max_categories = limits.max_categories(train.sparkSession)
        value_counts = limits.collect_bounded(
            counts,
            max_categories,
            f"labels and categories; raise {limits.MAX_CATEGORIES_KEY}",
        )
        values = {name: [] for name in columns}
        for row in sorted(value_counts, key=lambda row: (-row.n_rows, row.cell_value)):
            values[row.column_name].append(row.cell_value)
        if len(values[label]) > max_labels:
            raise ValueError(
                f"{label} has more than {max_labels} values; raise {limits.MAX_LABELS_KEY}"
            )
        return cls(
            features,
            label,
            sorted(values[label]),
            {name: values[name] for name in features.categorical},
        )

    def label_code(self) -> Column:
        return _code(self.label, self.labels)

    def category_code(self, name: str) -> Column:
        return _code(name, self.categories[name])

    def arity(self, name: str) -> int:
        return len(self.categories[name])

    def values(self) -> list[Column]:
        """Return one double column per feature: the unscaled numeric features, then the category codes."""
        columns = [
            *map(F.col, self.features.numeric),
            *map(self.category_code, self.features.categorical),
        ]
        return [column.cast("double") for column in columns]

    def standardized(self, train: DataFrame) -> list[Column]:
        """Return inputs for gradient methods: numeric features z-scored over ``train``, then one-hot categories."""
        inputs = []
        if numeric := self.features.numeric:
            moments = train.agg(
                *[F.array(F.avg(name), F.stddev_pop(name)) for name in numeric]
            ).first()
            inputs += [
                (F.col(name) - mean) / (stddev or 1.0)
                for name, (mean, stddev) in zip(numeric, moments)
            ]
        for name in self.categories:
            code = self.category_code(name)
            inputs += [
                (code == value).cast("double") for value in range(self.arity(name))
            ]
        return inputs

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write ``codes.json``. Models write this file last, so it also marks the model directory as complete."""
        text = json.dumps(asdict(self), ensure_ascii=False, indent=2)
        storage.write_text(spark, storage.join(directory, "codes.json"), text)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Encoder":
        saved = json.loads(
            storage.read_text(spark, storage.join(directory, "codes.json"))
        )
        features = Features(
            **{kind: tuple(names) for kind, names in saved.pop("features").items()}
        )
        return cls(features, **saved)


def _code(name: str, values: Sequence[str]) -> Column:
    """Encode column ``name`` as its index in ``values``, or 0 if the value is not found."""
    if len(values) <= MAX_SEARCHED_VALUES:
        return F.expr(
            f"int(greatest(array_position({string_array_sql(values)}, {identifier(name)}) - 1, 0))"
        )
    index = pd.Index(values)

    @F.pandas_udf("int")
    def lookup_codes(series: pd.Series) -> pd.Series:
        return pd.Series(index.get_indexer(series).clip(0))

    return lookup_codes(name)
