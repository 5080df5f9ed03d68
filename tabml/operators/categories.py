"""Drift of text columns: Pearson's chi-square test for the categories of two samples.

Values are counted in one grouped pass per sample, so a common category is summed
up before any shuffle.  The p-value is an expression of built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.operators.drift import COLUMN, column_list

#: Fractions that give erfc below ``_LARGE`` to 15 digits; above, it is less than 1e-17.
_FRACTIONS, _LARGE = 200, 40.0


def chi_square_pvalue(statistic: Column, freedom: Column) -> Column:
    """Chance that a chi-square variable with ``freedom`` degrees exceeds ``statistic``.

    With y half the statistic, the chance is a sum of terms y^a e^-y / Gamma(a + 1).
    For an even number of degrees a is 0, 1, 2 and so on below its half; for an odd
    one a is 1/2, 3/2 and so on, and erfc(sqrt(y)) is added (Abramowitz and Stegun, 26.4).
    """
    y = F.greatest(statistic / 2.0, F.lit(1e-300))
    odd = freedom % 2 == 1
    inner = F.aggregate(F.sequence(F.lit(_FRACTIONS), F.lit(1)), F.lit(1.0), lambda s, n: 1.0 + s * 2.0 * y / (2 * n + 1))
    erfc = F.when(y < _LARGE, 1.0 - 2.0 * F.sqrt(y / math.pi) * F.exp(-y) * inner).otherwise(0.0)
    # Logarithms, since single factors can leave the range of a double.
    first = F.when(odd, F.ln(y) / 2.0 - math.lgamma(1.5)).otherwise(0.0) - y
    terms = F.aggregate(
        F.slice(F.sequence(F.lit(0), F.floor(freedom / 2).cast("int")), 2, F.greatest(freedom.cast("int"), F.lit(0))),
        F.struct(first.alias("log"), F.lit(0.0).alias("sum")),
        lambda s, n: F.struct(
            (s["log"] + F.ln(y) - F.ln(n + F.when(odd, 0.5).otherwise(0.0))).alias("log"),
            (s["sum"] + F.exp(s["log"])).alias("sum"),
        ),
        lambda s: s["sum"],
    )
    chance = F.when(odd, erfc).otherwise(0.0) + terms
    return F.when(freedom > 0, F.least(F.greatest(chance, F.lit(0.0)), F.lit(1.0))).when(freedom == 0, 1.0)


def category_counts(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """How often each value of each column occurs, as ``name``; NULL is no value."""
    each = F.array(*[F.struct(F.lit(c).alias(COLUMN), F.col(c).cast("string").alias("category")) for c in cols])
    values = df.select(F.inline(each)).filter("category IS NOT NULL")
    return values.groupBy(COLUMN, "category").agg(F.count(F.lit(1)).alias(name))


def category_drift(ref: DataFrame, cur: DataFrame, cols: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Chi-square test per column of whether ``cur`` has the same shares of categories as ``ref``.

    Values are compared exactly and NULL is skipped.  A sample without values
    gives a NULL statistic, p-value and drift; a single category gives 0, 1 and false.
    """
    counts = category_counts(ref, cols, "r").join(category_counts(cur, cols, "c"), [COLUMN, "category"], "full").na.fill(0)
    # With n and m values, the two cells of a category with r and c of them together
    # add (r m - c n)^2 / (n m (r + c)): one pass gives the sums, the second the statistic.
    sizes = counts.groupBy(COLUMN).agg(
        F.sum("r").alias("ref_n"),
        F.sum("c").alias("cur_n"),
        F.count(F.lit(1)).alias("categories"),
        F.count_if(F.col("r") == 0).alias("new_categories"),
    )
    n, m = F.col("ref_n").cast("double"), F.col("cur_n").cast("double")
    cells = (F.col("r") * m - F.col("c") * n) ** 2 / (n * m * (F.col("r") + F.col("c")))
    statistics = (
        counts.join(F.broadcast(sizes), COLUMN)  # a row per tested column
        .filter((F.col("ref_n") > 0) & (F.col("cur_n") > 0))
        .groupBy(COLUMN)
        .agg(F.sum(cells).alias("statistic"))
    )
    tested = column_list(ref.sparkSession, cols).join(sizes, COLUMN, "left").na.fill(0).join(statistics, COLUMN, "left")
    return tested.withColumn(
        "p_value", F.when(F.col("statistic").isNotNull(), chi_square_pvalue(F.col("statistic"), F.col("categories") - 1))
    ).withColumn("drift", F.col("p_value") < alpha)
