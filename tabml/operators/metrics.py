"""Evaluation metrics of binary classifiers, grouped by any key (a model version, a fold).

Confusion counts and the class-1 metrics are one aggregate with partial
counts per partition.  The area under the ROC curve is exact: scores are
counted per distinct value and a parallel running sum of negatives gives,
for every positive, how many negatives score below it (Hanley and McNeil).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.operators.cumulative import running_sums
from tabml.session import checkpoint_root


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, by: Sequence[str], label: str, pred: str) -> DataFrame:
    """tp, fp, fn, tn and the row count per group, for positive class 1."""
    y = F.col(label) == 1
    p = F.col(pred).cast("double") == 1.0
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )


def with_class_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy and class-1 precision, recall and F1 to a table of confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": _ratio(tp + tn, F.col("rows")),
            "class1_precision": _ratio(tp, tp + fp),
            "class1_recall": _ratio(tp, tp + fn),
            "class1_f1": _ratio(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_matrix(df: DataFrame, by: Sequence[str], label: str, pred: str) -> DataFrame:
    """One row per group and (actual, predicted) in {0,1}x{0,1}, with zero counts kept."""
    c = confusion_counts(df, by, label, pred)
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("row_count"))
            for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return c.select(*by, F.inline(cells))


def score_counts(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    y = F.col(label)
    return df.groupBy(*by, score).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )


def auc_from_counts(counts: DataFrame, by: Sequence[str], score: str, partitions: int | None = None) -> DataFrame:
    """Exact AUC per group from per-score positive and negative counts; ties count half.

    Returns ``by``, positives, negatives and auc (NULL when a class is absent).
    """
    cum = running_sums(counts, by, score, ["neg"], partitions=partitions)
    below = F.col("neg_cum") - F.col("neg") / 2.0
    agg = cum.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * below).alias("_pairs"),
    )
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = F.when(denom > 0, F.col("_pairs") / denom)
    return agg.select(*by, "positives", "negatives", auc.alias("auc"))


def roc_auc(df: DataFrame, by: Sequence[str], label: str, score: str, partitions: int | None = None) -> DataFrame:
    """Exact area under the ROC curve per group (the probability a positive outranks a negative)."""
    return auc_from_counts(score_counts(df, by, label, score), by, score, partitions)


def roc_auc_binned(df: DataFrame, by: Sequence[str], label: str, score: str,
                   bins: int = 1000, partitions: int | None = None) -> DataFrame:
    """AUC with scores grouped into at most ``bins`` ordered bins of about equal row count.

    A group with at most ``bins`` distinct scores keeps every score as its own
    bin, so its AUC is exact.  Otherwise a score's bin is its cumulative row
    share scaled to ``bins``; rows of one bin count as tied.
    """
    counts = score_counts(df, by, label, score).withColumns({"rows": F.col("pos") + F.col("neg"), "scores": F.lit(1)})
    cum = running_sums(counts, by, score, ["rows", "scores"], partitions=partitions)
    binned_key = F.floor((F.col("rows_cum") - 1) * bins / F.col("rows_total")).cast("double")
    keyed = cum.withColumn("_bin", F.when(F.col("scores_total") <= bins, F.col(score)).otherwise(binned_key))
    per_bin = keyed.groupBy(*by, "_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return auc_from_counts(per_bin, by, "_bin", partitions).select(*by, "auc")


def score_separation(df: DataFrame, by: Sequence[str], label: str, score: str, partitions: int | None = None) -> DataFrame:
    """KS separation per group: the largest gap between the score distributions of the two classes.

    Returns ``by``, positives, negatives, ks_statistic (NULL when a class is
    absent) and threshold, the smallest score at which the gap is largest.
    Scores are counted per distinct value and both running counts come from
    one parallel running sum, so the gap is exact.
    """
    cum = running_sums(score_counts(df, by, label, score), by, score, ["pos", "neg"], partitions=partitions)
    gap = F.abs(
        F.try_divide(F.col("neg_cum"), F.col("neg_total")) - F.try_divide(F.col("pos_cum"), F.col("pos_total"))
    )
    best = (
        cum.withColumn("_gap", gap)
        .groupBy(*by)
        .agg(
            F.sum("pos").alias("positives"),
            F.sum("neg").alias("negatives"),
            F.max(F.struct(F.col("_gap"), -F.col(score))).alias("_best"),
        )
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return best.select(
        *by,
        "positives",
        "negatives",
        F.when(both, F.col("_best._gap")).alias("ks_statistic"),
        F.when(both, -F.col("_best.col2")).alias("threshold"),
    )


def auc_gains(pairs: DataFrame, by: Sequence[str], label: str, score: str, base: str,
              partitions: int | None = None) -> DataFrame:
    """How much better ``score`` separates the classes than ``base`` on the same rows, with its standard error.

    A positive's place is the share of negatives that score lower, a negative's
    the share of positives that score higher; ties count half.  The AUC is the
    mean place of either class, so the gain is the mean change of place, and the
    spread of the changes within each class gives its error (DeLong, DeLong and
    Clarke-Pearson).  Rows with equal scores are counted together throughout.

    Returns ``by``, rows, gain and standard_error; the last two are NULL with
    fewer than two rows of a class.
    """
    checkpoint_root(pairs.sparkSession)
    y = F.col(label)
    counts = pairs.groupBy(*by, F.col(score).alias("_own"), F.col(base).alias("_base")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    ).checkpoint()
    sides = F.array(*[F.struct(F.lit(s).alias("_side"), F.col(s).alias("_value")) for s in ("_own", "_base")])
    per_score = counts.select(*by, F.inline(sides), "pos", "neg").groupBy(*by, "_side", "_value").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    cum = running_sums(per_score, [*by, "_side"], "_value", ["pos", "neg"], partitions=partitions)
    places = cum.select(
        *by, "_side", "_value",
        F.try_divide(F.col("neg_cum") - F.col("neg") / 2.0, F.col("neg_total")).alias("pos_place"),
        F.try_divide(F.col("pos_total") - F.col("pos_cum") + F.col("pos") / 2.0, F.col("pos_total")).alias("neg_place"),
    )
    changes = counts
    for side in ("_own", "_base"):
        at = places.filter(F.col("_side") == side).select(
            *by, F.col("_value").alias(side), *[F.col(f"{c}_place").alias(f"{c}{side}") for c in ("pos", "neg")]
        )
        changes = changes.join(at, [*by, side])
    changes = changes.select(
        *by, "pos", "neg", *[(F.col(f"{c}_own") - F.col(f"{c}_base")).alias(f"{c}_change") for c in ("pos", "neg")]
    ).checkpoint()
    means = changes.groupBy(*by).agg(
        *[F.sum(c).alias(f"{c}_rows") for c in ("pos", "neg")],
        *[F.try_divide(F.sum(F.col(c) * F.col(f"{c}_change")), F.sum(c)).alias(f"{c}_mean") for c in ("pos", "neg")],
    )
    spread = changes.join(means, list(by)).groupBy(*by, *[c for c in means.columns if c not in by]).agg(
        *[F.sum(F.col(c) * (F.col(f"{c}_change") - F.col(f"{c}_mean")) ** 2).alias(f"{c}_squares") for c in ("pos", "neg")]
    )
    enough = (F.col("pos_rows") > 1) & (F.col("neg_rows") > 1)
    error = F.sqrt(sum(
        F.try_divide(F.col(f"{c}_squares"), (F.col(f"{c}_rows") - 1) * F.col(f"{c}_rows")) for c in ("pos", "neg")
    ))
    return spread.select(
        *by,
        (F.col("pos_rows") + F.col("neg_rows")).alias("rows"),
        F.when(enough, F.col("pos_mean")).alias("gain"),
        F.when(enough, error).alias("standard_error"),
    )
