"""What-if refits: without one of the inputs, and with the labels that arrive over the year."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import utc_day
from tabml.operators.metrics import roc_auc
from tabml.operators.prep import split_by_source, union_by_name
from tabml.plans.preparation import prepare_rows, processed_passengers, read_raw
from tabml.plans.promotion import compare_models, with_probability
from tabml.plans.training import (
    FIXED_FOREST,
    feature_names,
    fit_frame,
    fit_imputer,
    fit_model,
    with_holdout_split,
)
from tabml.session import checkpoint_root
from tabml.sources.tables import read_table
from tabml.spec import PASSENGERS, FeatureSpec

# Forests fitted at a time.
_PARALLEL_FITS = 4


def without_input(spec: FeatureSpec, column: str) -> FeatureSpec:
    """The spec without one feature column; a text column goes with its whole indicator block."""
    return replace(
        spec,
        numeric=tuple(c for c in spec.numeric if c != column),
        categorical=tuple(c for c in spec.categorical if c != column),
    )


def ablated_inputs(labelled: DataFrame, spec: FeatureSpec = PASSENGERS) -> DataFrame:
    """Holdout AUC of one forest with all inputs ('none' left out) and of one without each of them.

    ``labelled`` carries ``split_name``.  All forests share the fitted rows, their
    layout and the seed, so they differ by the missing input only.
    """
    fit_rows = fit_frame(labelled.filter("split_name = 'fit'"), spec).persist(StorageLevel.MEMORY_AND_DISK)
    specs = {name: without_input(spec, name) for name in ("none", *spec.features)}
    try:
        with ThreadPoolExecutor(max_workers=_PARALLEL_FITS) as pool:
            fits = pool.map(lambda s: fit_model(labelled, fit_rows, *FIXED_FOREST, spec=s), specs.values())
            models = dict(zip(specs, fits))
    finally:
        fit_rows.unpersist()
    widths = [(name, len(feature_names(model, specs[name]))) for name, model in models.items()]
    holdout = labelled.filter("split_name = 'holdout'").withColumn("sample", F.lit("holdout"))
    judged = compare_models(models, holdout, spec.label).filter("sample = 'holdout'").checkpoint()
    full = judged.filter("model = 'none'").select(F.col("auc").alias("_full"))
    return (
        labelled.sparkSession.createDataFrame(widths, "left_out string, n_features int")
        .join(judged.withColumnRenamed("model", "left_out"), "left_out", "left")
        .join(full, how="left")  # one row at most
        .select(
            "left_out", "n_features", F.coalesce("holdout_rows", F.lit(0)).alias("holdout_rows"), "auc",
            (F.col("_full") - F.col("auc")).alias("auc_loss"),
        )
    )


def ablate_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse the forest predicts unseen passengers without each of its input columns."""
    processed, _ = processed_passengers(spark, data_dir)
    return ablated_inputs(with_holdout_split(split_by_source(processed, "train"), PASSENGERS.key))


def backtest_retraining(labelled: DataFrame, arrived: DataFrame, spec: FeatureSpec = PASSENGERS) -> DataFrame:
    """Per ``arrival_month`` of new labels: AUC of a frozen model and of one refitted on all earlier months.

    ``labelled`` carries ``split_name``; both models are fitted on its fitted part,
    the second one also on what arrived before the month.  They are judged on
    the month's labels of rows whose key is neither in ``labelled`` nor among the
    labels of an earlier month.
    """
    checkpoint_root(labelled.sparkSession)
    month = "arrival_month"
    columns = [spec.key, spec.label, *spec.features]
    known = labelled.select(spec.key).distinct().withColumn("_known", F.lit(True))
    first = arrived.groupBy(spec.key).agg(F.min(month).alias("_first"))
    rows = arrived.select(month, *columns).join(first, spec.key).join(known, spec.key, "left").withColumn(
        "_judged", F.col("_known").isNull() & (F.col(month) == F.col("_first"))
    ).checkpoint()
    counts = {r[month]: r["count"] for r in rows.groupBy(month).count().orderBy(month).collect()}

    def refitted(before: object | None) -> PipelineModel:
        """The forest with the new labels of the months before one, or without any."""
        base, fitted = labelled.select(*columns), labelled.filter("split_name = 'fit'").select(*columns)
        if before is not None:
            new = rows.filter(F.col(month) < F.lit(before)).select(*columns)
            base, fitted = union_by_name(base, new), union_by_name(fitted, new)
        # A passenger can have several labels, and a seeded forest follows the order of its rows.
        laid_out = fit_frame(fitted, spec)
        return fit_model(base, laid_out.sortWithinPartitions(*laid_out.columns), *FIXED_FOREST, spec=spec)

    months = list(counts)
    with ThreadPoolExecutor(max_workers=_PARALLEL_FITS) as pool:
        frozen, *later = pool.map(refitted, [None, *months[1:]])
    spark = labelled.sparkSession
    sizes = [(m, sum(counts[e] for e in months[:n])) for n, m in enumerate(months)]
    expected = spark.createDataFrame(sizes, f"{month} date, new_fit_rows bigint")
    judged = rows.filter("_judged").select(month, *columns)
    # Nothing arrived before the first month, so its refitted model is the frozen one.
    answers = [
        with_probability(model, judged.filter(F.col(month) == F.lit(m)), "retrained")
        for m, model in zip(months, [frozen, *later])
    ] or [judged.withColumn("retrained", F.lit(0.0))]
    scored = with_probability(frozen, union_by_name(*answers), "frozen")
    each = F.array(*[F.struct(F.lit(n).alias("model"), F.col(n).alias("probability")) for n in ("frozen", "retrained")])
    auc = roc_auc(scored.select(month, spec.label, F.inline(each)), [month, "model"], spec.label, "probability")
    by_month = auc.groupBy(month).agg(
        F.max(F.col("positives") + F.col("negatives")).alias("judged_rows"),
        F.max("positives").alias("positives"),
        *[F.max(F.when(F.col("model") == n, F.col("auc"))).alias(f"{n}_auc") for n in ("frozen", "retrained")],
    )
    return expected.join(by_month, month, "left").na.fill(0, ["judged_rows", "positives"])


def backtest_monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether refitting on each month's new labels would have beaten leaving the model alone."""
    raw = read_raw(spark, data_dir)
    processed, means = processed_passengers(spark, data_dir)
    labelled = with_holdout_split(split_by_source(processed, "train"), PASSENGERS.key)
    new = read_table(spark, data_dir, "passenger_batches").filter("Survived IS NOT NULL").distinct()
    prepared = prepare_rows(new, means).withColumn("arrival_month", F.trunc(utc_day("loaded_at"), "month"))
    # A forest takes no missing numbers, so an unknown family size becomes the most frequent one.
    filled = fit_imputer(union_by_name(*raw)).transform(prepared)
    return backtest_retraining(labelled, filled)
