"""A lookup-table baseline that predicts from the labels of similar training records. A model should outperform it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.operators.counting import count_by, with_share
from fishplate.operators.joins import Lookup
from fishplate.operators.ranking import most_frequent

SHORTLIST_SHARE = 0.25


class GridBaseline:
    """Label frequencies per grid cell. ``widths`` maps each numeric column to its cell width."""

    def __init__(self, records: DataFrame, widths: Mapping[str, float], label: str):
        self.cell = {
            f"_{name}_cell": F.floor(F.col(name) / width)
            for name, width in widths.items()
        }
        shares = with_share(
            count_by(records.withColumns(self.cell), *self.cell, label), list(self.cell)
        )
        shortlisted_label = F.when(F.col("share") >= SHORTLIST_SHARE, F.col(label))
        self.cells = Lookup.of(
            shares.groupBy(*self.cell).agg(
                most_frequent(label).alias("prediction"),
                F.sort_array(F.collect_list(shortlisted_label)).alias("shortlist"),
                F.map_from_entries(F.collect_list(F.struct(label, "share"))).alias(
                    "shares"
                ),
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the cell's most frequent label as ``prediction``, likely labels as ``shortlist``, and all ``shares``."""
        return self.cells.join_onto(df.withColumns(self.cell), list(self.cell)).drop(
            *self.cell
        )
