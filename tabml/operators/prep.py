"""Row-level preparation operators: tagging, unions, fills, drops and splits.

Each is a projection or filter over the input, so Catalyst fuses chains of
them into one codegen stage and pushes filters and column pruning into the
scan.  The only step that needs a pass over the data is ``column_means``,
one aggregate with partial sums on every partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.functions.columns import finite_or_null


def tag_source(df: DataFrame, value: str, col: str = "source") -> DataFrame:
    """Add a constant origin column."""
    return df.withColumn(col, F.lit(value))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Bag union matched by column name; a column missing from an input is NULL there."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def split_by_source(df: DataFrame, value: str, col: str = "source", drop: Iterable[str] = ()) -> DataFrame:
    """Rows whose tag equals ``value``, without the tag and the listed columns."""
    return df.filter(F.col(col) == F.lit(value)).drop(col, *drop)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    present = set(df.columns)
    return df.drop(*[c for c in cols if c in present])


def align_schema(df: DataFrame, schema: T.StructType | Iterable[T.StructField]) -> DataFrame:
    """Select the schema's columns in its order, casting, with absent columns as typed NULLs."""
    present = set(df.columns)
    cols = []
    for f in schema:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_batch(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append ``incoming`` to ``history`` with every value landing in the column of its name."""
    return history.unionByName(align_schema(incoming, history.schema))


def split_labelled(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a label, rows without one)."""
    return df.filter(F.col(label).isNotNull()), df.filter(F.col(label).isNull())


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULL (and NaN in double columns) per column with a constant."""
    types = dict(df.dtypes)
    exprs = {}
    for c, v in values.items():
        if c not in types:
            continue
        filled = finite_or_null(c) if types[c] in ("double", "float") else F.col(c)
        exprs[c] = F.coalesce(filled, F.lit(v).cast(types[c]))
    return df.withColumns(exprs) if exprs else df


def column_means(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """One row: ``<col>_mean`` and ``<col>_n`` per column, skipping NULL and NaN.

    A single aggregate computes every column in one pass with map-side
    partial sums; a mean over no values is NULL.
    """
    aggs: list[Column] = []
    for c in cols:
        v = finite_or_null(c)
        aggs.append(F.avg(v).alias(f"{c.lower()}_mean"))
        aggs.append(F.count(v).alias(f"{c.lower()}_n"))
    return df.agg(*aggs)


def impute_with(df: DataFrame, means: Mapping[str, float | None]) -> DataFrame:
    """Replace NULL and NaN with the given per-column values."""
    exprs = {c: F.coalesce(finite_or_null(c), F.lit(m).cast("double")) for c, m in means.items()}
    return df.withColumns(exprs)


def impute_mean(df: DataFrame, cols: Iterable[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Fill NULL and NaN in ``cols`` with their means over ``fit_on`` (default: ``df`` itself).

    The means are one aggregate job; only the scalars reach the driver.
    """
    cols = list(cols)
    row = column_means(fit_on if fit_on is not None else df, cols).first()
    return impute_with(df, {c: row[f"{c.lower()}_mean"] for c in cols})


def require_rows(df: DataFrame, what: str = "input") -> None:
    """Raise ``ValueError`` when ``df`` has no rows (stops at the first row found)."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")


def head(df: DataFrame, n: int, order_by: str | Column | Iterable[str | Column]) -> DataFrame:
    """The first ``n`` rows by a key; a top-k over partitions, not a full sort."""
    keys = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    return df.orderBy(*keys).limit(n)
