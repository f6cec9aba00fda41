"""Filter wide rows by their position in Parquet files, so only the columns used to select them are shuffled.

Joins and aggregations run on a narrow projection that includes the row positions. The selection is applied as a
bitmap with one bit per stored row, which can still be broadcast when a list of keys would be far too large.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

from starload.operators.sizing import with_join_hint
from starload.scratch import materialize

ROW_POSITION_COLUMNS = ("_file", "_row")
_POSITION_PRESERVING_NODES = (
    "Project",
    "Filter",
    "Repartition",
    "RepartitionByExpression",
)


def _has_row_positions(df: DataFrame) -> bool:
    """Return whether every row maps to a distinct row of a Parquet file."""
    plan = df._jdf.queryExecution().analyzed()
    metadata_columns = plan.metadataOutput()
    if (
        metadata_columns.size() != 1
        or "row_index" not in metadata_columns.head().dataType().catalogString()
    ):
        return False
    while plan.nodeName() in _POSITION_PRESERVING_NODES:
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add the `ROW_POSITION_COLUMNS`, materializing `df` first unless it is read directly from Parquet."""
    parquet_df = df if _has_row_positions(df) else materialize(df)
    return parquet_df.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"
    )


def _row_bit_mask() -> Column:
    return expr("shiftleft(1L, int(_row % 64))")


def filter_by_row_positions(
    df: DataFrame, positions: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter the output of `with_row_positions` to the rows at `positions`, or exclude them with `left_anti`."""
    word = expr("_row DIV 64")
    bitmap = materialize(
        positions.groupBy("_file", word)
        .agg(bit_or(_row_bit_mask()))
        .toDF("_in_file", "_word", "_bits")
    )
    is_set = col("_bits").bitwiseAND(_row_bit_mask()) != 0
    join_condition = (col("_file") == col("_in_file")) & (word == col("_word")) & is_set
    return df.join(with_join_hint(bitmap), join_condition, how).drop(
        *ROW_POSITION_COLUMNS
    )
