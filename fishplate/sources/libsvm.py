"""Sparse labelled examples in the LIBSVM text format: ``label index:value ...``, with 1-based indices.

Spark's built-in reader fails on the first malformed line and does not keep line ids, and its writer reformats numbers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.functions import cells
from fishplate.operators.cleaning import select_with_barrier
from fishplate.runtime.storage import checkpoint_as_parquet
from fishplate.sources.staged_csv import ParsedLines

NO_LABEL = -1
MAX_INDEX = 2**31 - 1

_POSITION_COLUMNS = ("line_id", "file_id", "line_no", "line_text")
_EXAMPLE_PATTERN = rf"\A{cells.NUMBER}(?: ++[0-9]++:{cells.NUMBER})*+\z"


def read_examples(lines: DataFrame, store: bool = False) -> ParsedLines:
    """Parse lines into ``line_id``, ``label``, ``indices`` and ``feature_values``, skipping blank and ``#`` lines.

    If ``store`` is set, the result is checkpointed so that reading the examples and malformed lines does not reparse.
    """
    text = F.trim("line_text")
    data_lines = lines.filter((text != "") & ~text.startswith("#"))
    matched = data_lines.select(
        *_POSITION_COLUMNS, F.when(text.rlike(_EXAMPLE_PATTERN), text).alias("example")
    )
    parsed = select_with_barrier(
        matched,
        *_POSITION_COLUMNS,
        F.substring_index("example", " ", 1).cast("double").alias("label"),
        F.regexp_extract_all("example", F.lit(" ([0-9]++)"))
        .cast("array<double>")
        .alias("indices"),
        F.regexp_extract_all("example", F.lit(":([^ ]++)"))
        .cast("array<double>")
        .alias("feature_values"),
    )
    max_abs_value = F.greatest(
        F.abs("label"), F.array_max("feature_values"), -F.array_min("feature_values")
    )
    problem = (
        F.when(F.isnull("indices"), "not a label followed by index:value pairs")
        .when(max_abs_value == float("inf"), "number out of range")
        .when(
            (F.array_min("indices") < 1) | (F.array_max("indices") > MAX_INDEX),
            "index out of range",
        )
        .when(
            F.sort_array(F.array_distinct("indices")) != F.col("indices"),
            "indices are not ascending",
        )
    )
    validated = parsed.withColumn("problem", problem).withColumns(
        {
            "indices": F.col("indices").try_cast("array<int>"),
            "line_text": F.expr("nvl2(problem, line_text, NULL)"),
        }
    )
    validated = checkpoint_as_parquet(validated) if store else validated
    return ParsedLines(
        validated.filter(F.isnull("problem")).select(
            "line_id", "label", "indices", "feature_values"
        ),
        validated.filter(F.isnotnull("problem")).select(*_POSITION_COLUMNS, "problem"),
    )


def with_num_features(examples: DataFrame) -> DataFrame:
    """Add ``n_features``, the maximum feature index across all examples."""
    max_index = examples.agg(F.coalesce(F.max(F.array_max("indices")), F.lit(0)))
    return examples.withColumn("n_features", max_index.scalar())


def from_numeric_csv(
    lines: DataFrame, label_position: int, has_header: bool
) -> DataFrame:
    """Convert numeric CSV lines to a ``libsvm_line`` column, which is null if any cell is non-numeric.

    The cell at ``label_position`` (0-based) is the label; ``NO_LABEL`` labels every line 1. Empty and zero
    cells are omitted but still take up a feature index, and numbers keep their original formatting.
    """
    if label_position < NO_LABEL:
        raise ValueError(
            f"the label position must be {NO_LABEL} or more, not {label_position}"
        )
    text_sql = "concat('1,', line_text)" if label_position == NO_LABEL else "line_text"
    label_index = max(label_position, 0)
    cell_sql = f"struct({cells.text_sql('cell')} AS text, {cells.number_sql('cell')} AS number)"
    split_df = lines.filter(F.col("line_no") > int(has_header)).selectExpr(
        *_POSITION_COLUMNS,
        f"transform(split({text_sql}, ','), cell -> {cell_sql}) AS cells",
    )
    labelled_df = split_df.selectExpr(
        *_POSITION_COLUMNS,
        f"get(cells, {label_index}) AS label",
        f"concat(slice(cells, 1, {label_index}), slice(cells, {label_index + 2}, size(cells))) AS features",
    )
    is_numeric = "label.number IS NOT NULL AND forall(features, f -> f.text IS NULL OR f.number IS NOT NULL)"
    pairs_sql = "transform(features, (f, i) -> if(f.number <> 0, concat(i + 1, ':', f.text), NULL))"
    line_sql = f"concat_ws(' ', if(label.number = 0, '0', label.text), {pairs_sql})"
    return labelled_df.selectExpr(
        *_POSITION_COLUMNS, f"if({is_numeric}, {line_sql}, NULL) AS libsvm_line"
    )
