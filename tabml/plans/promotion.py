"""Choosing the production model: promotion by holdout quality, a challenge, a replay of requests."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import utc_day
from tabml.operators.metrics import auc_from_counts, confusion_counts, roc_auc, score_counts, with_class_metrics
from tabml.operators.prep import split_by_source, union_by_name
from tabml.operators.registry import ModelRegistry
from tabml.plans.preparation import mean_values, prepare_rows, processed_passengers, read_raw
from tabml.plans.requests import distinct_requests, production_model, request_records
from tabml.plans.retraining import combined_history, retrained_on_batches
from tabml.plans.scoring import score_raw
from tabml.plans.training import (
    DEFAULT_GRID,
    SEED,
    fit_frame,
    fit_imputer,
    fit_model,
    grid_points,
    positive_probability,
    predictions,
    train_passengers,
    with_holdout_split,
    with_imputer,
)
from tabml.session import checkpoint_root, fresh_dir, scratch_dir
from tabml.sources.tables import read_table, write_table
from tabml.spec import PASSENGERS


def with_probability(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """Add the model's probability of class 1 as ``name``; all other columns stay as they are."""
    kept = rows.select(F.struct(*rows.columns).alias("_row"), *rows.columns)
    scored = model.transform(kept)
    return scored.select("_row.*", positive_probability(scored).alias(name))


# ---------------------------------------------------------------- the best of several versions


def register_forests(spark: SparkSession, data_dir: str, registry: ModelRegistry, grid: dict = DEFAULT_GRID) -> None:
    """Fit one forest per setting on the fitted part, and register each with its holdout AUC."""
    processed, _ = processed_passengers(spark, data_dir)
    labelled = with_holdout_split(split_by_source(processed, "train"), PASSENGERS.key)
    imputer = fit_imputer(union_by_name(*read_raw(spark, data_dir)))
    fit_rows = fit_frame(labelled.filter("split_name = 'fit'")).persist(StorageLevel.MEMORY_AND_DISK)
    holdout = labelled.filter("split_name = 'holdout'")
    points = grid_points(grid)
    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            models = list(pool.map(lambda p: with_imputer(imputer, fit_model(labelled, fit_rows, *p, SEED)), points))
    finally:
        fit_rows.unpersist()
    scored = union_by_name(
        *[predictions(m, holdout, [PASSENGERS.label]).withColumn("point", F.lit(n)) for n, m in enumerate(models)]
    )
    auc = {r.point: r.auc for r in roc_auc(scored, ["point"], PASSENGERS.label, "probability").collect()}
    for n, (model, (trees, depth)) in enumerate(zip(models, points)):
        registry.register(model, {"num_trees": trees, "max_depth": depth, "auc": auc.get(n)})


def promote_best(registry: ModelRegistry) -> int:
    """Put the version with the highest registered AUC into production, the latest of equal ones."""
    auc = F.col("details")["auc"].try_cast("double")
    best = registry.versions().orderBy(auc.desc_nulls_last(), F.desc("model_version")).first()
    if best is None:
        raise ValueError("the registry has no model versions")
    registry.promote(best.model_version)
    return best.model_version


def score_with_production(registry: ModelRegistry, raw: DataFrame) -> DataFrame:
    """Raw passengers scored by the version that the registry marks as production."""
    version, model = registry.load_production()
    return score_raw(model, raw).select("PassengerId", F.lit(version).alias("model_version"), "probability", "prediction")


def score_with_promoted_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a forest per setting, promote the best and score the unlabelled file with it."""
    registry = ModelRegistry(spark, fresh_dir(spark, data_dir, "promotion"))
    register_forests(spark, data_dir, registry)
    promote_best(registry)
    _, test = read_raw(spark, data_dir)
    return score_with_production(registry, test)


# ---------------------------------------------------------------- current against retrained model


def compare_models(models: dict[str, PipelineModel], rows: DataFrame, label: str = "Survived") -> DataFrame:
    """Quality of every model on every ``sample`` of the rows, and on ``all`` of them.

    One row per model and sample: holdout_rows, positives, auc (NULL when a
    class is absent) and accuracy.  Only labelled rows count; each is scored once.
    """
    checkpoint_root(rows.sparkSession)
    for name, model in models.items():
        rows = with_probability(model, rows, f"_{name}")
    each = F.array(*[F.struct(F.lit(n).alias("model"), F.col(f"_{n}").alias("probability")) for n in models])
    answers = rows.select("sample", label, F.inline(each))
    counts = score_counts(answers, ["model", "sample"], label, "probability").checkpoint()
    whole = counts.groupBy("model", F.lit("all").alias("sample"), "probability").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    counts = counts.unionByName(whole)
    right = counts.groupBy("model", "sample").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("holdout_rows"),
        F.sum(F.when(F.col("probability") > 0.5, F.col("pos")).otherwise(F.col("neg"))).alias("right"),
    )
    auc = auc_from_counts(counts, ["model", "sample"], "probability")
    return auc.join(right, ["model", "sample"]).select(
        "model", "sample", "holdout_rows", "positives", "auc", F.try_divide("right", "holdout_rows").alias("accuracy")
    )


def challenge(registry: ModelRegistry, current: PipelineModel, challenger: PipelineModel, rows: DataFrame,
              samples: tuple[str, ...]) -> DataFrame:
    """Judge both models on the same unseen rows, and promote the challenger only if its AUC is higher.

    Both are registered with their quality on all rows; one row per model and
    sample says how they did and which is in production now.
    """
    spark = rows.sparkSession
    models = {"current": current, "retrained": challenger}
    found = compare_models(models, rows).checkpoint()
    quality = {r.model: r for r in found.filter("sample = 'all'").collect()}
    versions = {}
    for name, model in models.items():
        own = quality.get(name)
        details = {} if own is None else {k: own[k] for k in ("auc", "accuracy", "holdout_rows")}
        versions[name] = registry.register(model, {"model": name, **details})
    registry.promote(versions["current"])
    known = [quality[n].auc for n in models if n in quality and quality[n].auc is not None]
    if len(known) == 2 and known[1] > known[0]:
        registry.promote(versions["retrained"])
    winner = next(n for n, v in versions.items() if v == registry.production_version())
    expected = spark.createDataFrame([(m, s) for m in models for s in (*samples, "all")], "model string, sample string")
    return (
        expected.join(found, ["model", "sample"], "left")
        .na.fill(0, ["holdout_rows", "positives"])
        .withColumn("in_production", F.col("model") == winner)
    )


def challenge_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned model against the one retrained on arrived batches, on holdout rows of both periods."""
    current = train_passengers(spark, data_dir).tuned.model
    retrained = retrained_on_batches(spark, data_dir).tuned.model
    labelled = combined_history(spark, data_dir).filter("Survived IS NOT NULL")
    rows = with_holdout_split(labelled, PASSENGERS.key).filter("split_name = 'holdout'")
    sample = F.when(F.col("origin") == "train", "history").otherwise("arrived")
    registry = ModelRegistry(spark, fresh_dir(spark, data_dir, "challenge"))
    return challenge(registry, current, retrained, rows.withColumn("sample", sample), ("history", "arrived"))


def live_quality(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Per UTC month of ``loaded_at``: how well the model predicts the labels that arrived then."""
    checkpoint_root(labelled.sparkSession)
    month = F.trunc(utc_day("loaded_at"), "month").alias("arrival_month")
    scored = with_probability(model, labelled, "probability").select(month, "Survived", "probability").checkpoint()
    scored = scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))
    by = ["arrival_month"]
    metrics = with_class_metrics(confusion_counts(scored, by, "Survived", "prediction"))
    return metrics.join(roc_auc(scored, by, "Survived", "probability"), by).select(
        "arrival_month", F.col("rows").alias("labelled_rows"), "positives",
        (F.col("tp") + F.col("fp")).alias("predicted_positives"), "auc", "accuracy", "class1_precision", "class1_recall",
    )


def live_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned model against the labels of arrived batches, to see whether it ages; equal rows count once."""
    labelled = read_table(spark, data_dir, "passenger_batches").filter("Survived IS NOT NULL").distinct()
    prepared = prepare_rows(labelled, mean_values(*read_raw(spark, data_dir)))
    return live_quality(train_passengers(spark, data_dir).tuned.model, prepared)


# ---------------------------------------------------------------- replay of logged requests


def stored_valid(records: DataFrame) -> DataFrame:
    """Valid records, stored before they are scored.

    A filter on ``valid`` over records that are not stored is pushed below their
    projections, and every use of a field then repeats its checks.
    """
    return records.sparkSession.read.schema(records.schema).parquet(
        write_table(records, scratch_dir(records.sparkSession))
    ).filter("valid")


def shadow_scores(production: PipelineModel, candidate: PipelineModel, records: DataFrame, out_dir: str) -> DataFrame:
    """Per month of arrival, how the candidate's answers to valid records differ from production's.

    Both models score in one pass.  Records whose prediction changes are written
    to ``out_dir`` with both probabilities.
    """
    checkpoint_root(records.sparkSession)
    valid = stored_valid(records)
    both = with_probability(candidate, with_probability(production, valid, "production"), "candidate")
    month = F.trunc(utc_day("received_at"), "month").alias("arrival_month")
    scored = both.select("request_id", "record_index", "client_id", month, "production", "candidate").checkpoint()
    was, now = F.col("production") > 0.5, F.col("candidate") > 0.5
    write_table(scored.filter(was != now), out_dir)
    return scored.groupBy("arrival_month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~was & now).alias("to_positive"),
        F.count_if(was & ~now).alias("to_negative"),
        F.avg(F.col("candidate") - F.col("production")).alias("mean_shift"),
    )


def shadow_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests answered by the production model and by the one retrained on arrived batches."""
    records = request_records(distinct_requests(spark, data_dir))
    candidate = retrained_on_batches(spark, data_dir).tuned.model
    return shadow_scores(production_model(spark, data_dir), candidate, records, fresh_dir(spark, data_dir, "shadow"))


# ---------------------------------------------------------------- records prepared unlike the training data


def serving_skew(model: PipelineModel, records: DataFrame, age_mean: float | None) -> DataFrame:
    """Per client, the valid records that the training rules would prepare differently, and the answers that changes.

    The family fields are derived anew from their parts, and an age of 0, sent
    when it is unknown, becomes ``age_mean``; the other fields stay as sent.
    """
    # Counts of any size are valid, so their sum may need more than an integer.
    family = F.col("SibSp").cast("bigint") + F.col("Parch") + 1
    alone = F.when(family == 1, 1).otherwise(0)
    valid = stored_valid(records).withColumns({
        "_family": (F.col("FamilySize") != family) | (F.col("IsAlone") != alone),
        "_age": F.col("Age") == 0,
    })
    sent = with_probability(model, valid, "_sent")
    corrected = sent.withColumns({
        "FamilySize": family,
        "IsAlone": alone,
        "Age": F.when(F.col("_age"), F.lit(age_mean).cast("double")).otherwise(F.col("Age")),
    })
    scored = with_probability(model, corrected, "_corrected")
    return scored.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_family").alias("wrong_family"),
        F.count_if("_age").alias("unknown_age"),
        F.count_if(F.col("_family") | F.col("_age")).alias("skewed"),
        F.count_if((F.col("_sent") > 0.5) != (F.col("_corrected") > 0.5)).alias("changed_answers"),
    )


def serving_skew_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which clients prepare scoring records unlike the training data, and how many answers that changes."""
    records = request_records(distinct_requests(spark, data_dir))
    return serving_skew(production_model(spark, data_dir), records, mean_values(*read_raw(spark, data_dir))["Age"])
