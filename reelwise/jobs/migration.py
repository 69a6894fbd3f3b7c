"""Migrate a database to another catalog, name or table format, and verify that the data is unchanged."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.names import quoted_columns, quoted, unique_column_name
from reelwise.functions.numbers import sum_or_zero
from reelwise.operators import spreading
from reelwise.operators.assembly import create_metrics_table
from reelwise.operators.frequencies import FrequencyStats
from reelwise.session import max_shuffle_partitions
from reelwise.storage.database import Database

_REPORT_SCHEMA = (
    "table_name string, column_name string, position int, format string, "
    "row_count bigint, null_count bigint, distinct_values bigint, differing_rows bigint"
)


def migrate(source: Database, target: Database) -> DataFrame:
    """Copy every table from `source` to `target` in the target's format, and reconcile the two.

    The source is not modified. A rerun overwrites the target tables' data and schema. The result has
    one row per copied column, and `differing_rows` is 0 for every table that matches its source.
    """
    if source.namespace == target.namespace or source.location == target.location:
        raise ValueError(f"{source.namespace} cannot be migrated onto itself.")
    reports = [create_metrics_table(source.spark, _REPORT_SCHEMA, [])]
    for table in source.tables():
        source_df = source.read(table)
        target_df = target.write(
            table, source_df, source.partitioning(table), source.tag(table)
        )
        frequencies = FrequencyStats(target_df)
        table_details = {
            "table_name": F.lit(table),
            "format": F.lit(target.format_of(table)),
            "differing_rows": count_mismatched_rows(source_df, target_df, frequencies),
        }
        reports.append(
            _compute_column_stats(target_df, frequencies).withColumns(table_details)
        )
    return reduce(DataFrame.unionByName, reports)


def count_mismatched_rows(
    left: DataFrame, right: DataFrame, frequencies: FrequencyStats | None = None
) -> Column:
    """Count the rows on either side with no match on the other, including duplicates (multiset symmetric difference).

    Only common rows are pre-aggregated before the shuffle. `frequencies` may come from either side.
    """
    frequencies = frequencies or FrequencyStats(left)
    columns = quoted_columns(left)
    sign_col = unique_column_name("sign", left)
    signed_df = left.select(F.lit(1).alias(sign_col), *columns).union(
        right.select(F.lit(-1), *columns)
    )
    is_common = frequencies.is_common(*frequencies.columns)
    splits = signed_df.filter(is_common), _repartition_by_size(
        signed_df.filter(~is_common), columns, 2 * frequencies.size
    )
    count_diffs = reduce(
        DataFrame.union,
        [df.groupBy(columns).agg(F.sum(sign_col).alias(sign_col)) for df in splits],
    )
    return count_diffs.agg(sum_or_zero(F.abs(sign_col))).scalar()


def _compute_column_stats(df: DataFrame, frequencies: FrequencyStats) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(frequencies.size).alias("row_count"),
            F.lit(frequencies.null_counts[name]).alias("null_count"),
            F.count(quoted(name)).alias("distinct_values"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return (
        _distinct_values(df, frequencies)
        .agg(F.array(column_stats).alias("figures"))
        .select(F.inline("figures"))
    )


def _distinct_values(df: DataFrame, frequencies: FrequencyStats) -> DataFrame:
    """Return one row per distinct value of each column. Only common values are deduplicated before the shuffle."""
    values = _distinct(
        _explode_column_values(
            df, {name: frequencies.is_common(name) for name in df.columns}
        )
    )
    if high_cardinality_cols := [
        name for name in df.columns if not frequencies.has_few_values(name)
    ]:
        rare_df = _explode_column_values(
            df, {name: ~frequencies.is_common(name) for name in high_cardinality_cols}
        )
        rare_df = _repartition_by_size(
            rare_df,
            quoted_columns(rare_df),
            len(high_cardinality_cols) * frequencies.size,
        )
        values = values.unionByName(_distinct(rare_df), allowMissingColumns=True)
    return values


def _explode_column_values(
    df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per non-null value that meets its column's condition, with all other columns set to null."""
    index_col = unique_column_name("place", df)
    value_exprs = [
        F.when((F.col(index_col) == index) & condition, F.col(quoted(name))).alias(name)
        for index, (name, condition) in enumerate(conditions.items())
    ]
    values = df.withColumn(
        index_col, F.explode(F.lit(list(range(len(conditions)))))
    ).select(value_exprs)
    return values.filter(reduce(or_, map(F.isnotnull, quoted_columns(values))))


def _distinct(df: DataFrame) -> DataFrame:
    """Deduplicate rows with `groupBy`, which, unlike `DataFrame.distinct`, supports map columns."""
    return df.groupBy(quoted_columns(df)).agg({})


def _repartition_by_size(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Repartition by `keys`, using at least the session's shuffle partition count because rows may be wide."""
    return spreading.repartition_by_size(
        df,
        *keys,
        size=max(
            size, max_shuffle_partitions(df.sparkSession) * spreading.ROWS_PER_TASK
        ),
    )
