"""Helpers to rename, select, union and unpivot columns of DataFrames without a fixed schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_other_columns(rows: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the column names of ``rows`` that are not in ``exclude``, in schema order."""
    return [name for name in rows.columns if name not in exclude]


def rename_keys(rows: DataFrame, rename_map: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising ``ValueError`` for missing ones, which Spark would silently ignore."""
    missing = [name for name in rename_map if name not in rows.columns]
    if missing:
        raise ValueError(f"Cannot rename {missing}: the table has only {rows.columns}.")
    return rows.toDF(*(rename_map.get(name, name) for name in rows.columns))


def rename_unit_suffix(rows: DataFrame, unit: str = "ft") -> DataFrame:
    """Turn a bracketed unit into a suffix: ``ELEVATION [ft]`` becomes ``ELEVATION_ft``."""
    return rows.toDF(*(name.replace(f" [{unit}]", f"_{unit}") for name in rows.columns))


def lowercase_columns(rows: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Lowercase the top-level column names, except those in ``exclude``."""
    return rows.toDF(
        *(name if name in exclude else name.lower() for name in rows.columns)
    )


def select_existing_columns(rows: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Select the given columns, ignoring any that do not exist."""
    return rows.select(*(column(name) for name in column_names if name in rows.columns))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown copies a projected column's expression into every filter that references it.
    Spark does not push these filters through a generator, so a single-row ``inline`` prevents
    repeated evaluation.
    """
    row_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", F.inline(F.array(row_struct)))


def unpivot_cases(
    label_col: str, cases: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Build a multi-column unpivot generator: one row per case, with its key in ``label_col``."""
    row_structs = (
        F.struct(
            F.lit(label).alias(label_col),
            *(expr.alias(name) for name, expr in exprs.items()),
        )
        for label, exprs in cases.items()
    )
    return F.inline(F.array(*row_structs))
