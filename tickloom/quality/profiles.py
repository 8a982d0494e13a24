"""Data quality checks that apply to any declared table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from tickloom.functions.numbers import all_of
from tickloom.operators.changes import stack
from tickloom.warehouse import TableSpec


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, and maximum string length, in a single scan.

    Values are unpivoted into narrow rows with one column per data type and partially aggregated before the shuffle.
    """
    dtypes = dict(df.dtypes)
    value_columns = {
        dtype: f"value_{index}"
        for index, dtype in enumerate(dict.fromkeys(["string", *dtypes.values()]))
    }

    def build_value_struct(position: int, name: str) -> Column:
        values = {
            column: lit(None).cast(dtype) for dtype, column in value_columns.items()
        } | {value_columns[dtypes[name]]: col(name)}
        return struct(
            lit(position).alias("place"),
            *[value.alias(column) for column, value in values.items()],
        )

    unpivoted = df.select(
        inline(
            array(
                *[
                    build_value_struct(position, name)
                    for position, name in enumerate(dtypes)
                ]
            )
        )
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("copies"))
    # Add one placeholder row per column so that an empty table's columns still appear in the result.
    placeholders = (
        df.sparkSession.range(len(dtypes), numPartitions=1)
        .toDF("place")
        .withColumn("copies", lit(0))
    )
    is_null = all_of(col(column).isNull() for column in value_columns.values())
    by_column = stack([value_counts, placeholders]).groupBy(
        lit(list(dtypes))[col("place")].alias("column_name")
    )
    return by_column.agg(
        F.sum("copies").alias("row_count"),
        F.sum(when(is_null, col("copies"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(length(value_columns["string"])).alias("max_length"),
    )


def count_constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows that violate each not-null and max-length constraint. Imported rows were never validated."""
    rules = [(name, "required", col(name).isNull()) for name in spec.required]
    rules += [
        (name, "max_length", length(name) > max_length)
        for name, max_length in spec.max_lengths.items()
    ]
    counts = [
        struct(
            lit(name).alias("column_name"),
            lit(rule).alias("rule_name"),
            count_if(is_violation).alias("bad_rows"),
        )
        for name, rule, is_violation in rules
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Find keys that occur in multiple rows. ``distinct_rows`` is 1 for exact duplicates and higher for conflicts."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    key_counts = row_counts.groupBy(*key_columns).agg(
        F.sum("copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.filter(col("row_count") > 1)
