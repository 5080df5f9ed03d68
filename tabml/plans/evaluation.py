"""Holdout evaluation of registered model versions, and champion promotion.

Every version's holdout predictions are evaluated in one grouped pass per
metric family; the registry is a small dimension table joined by
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import is_integer_text
from tabml.operators.calibration import calibrated_scores
from tabml.operators.metrics import (
    auc_from_counts,
    auc_gains,
    confusion_counts,
    confusion_matrix,
    roc_auc,
    roc_auc_binned,
    score_separation,
    with_class_metrics,
)
from tabml.plans.preparation import prepare_rows, read_raw
from tabml.session import workspace
from tabml.sources.tables import read_table, write_table

VERSION = "model_version"


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def confusion_matrix_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted class counts per model version, zero cells included."""
    cm = confusion_matrix(_scores(spark, data_dir), [VERSION], "Survived", "prediction")
    return cm.select(VERSION, "actual", "predicted", "row_count")


def classification_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 per model version."""
    m = with_class_metrics(confusion_counts(_scores(spark, data_dir), [VERSION], "Survived", "prediction"))
    return m.select(VERSION, "accuracy", "class1_precision", "class1_recall", "class1_f1")


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact holdout AUC per model version, with its class counts."""
    return roc_auc(_scores(spark, data_dir), [VERSION], "Survived", "probability")


def roc_auc_binned_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout AUC per model version from at most 1,000 ordered score bins."""
    return roc_auc_binned(_scores(spark, data_dir), [VERSION], "Survived", "probability", bins=1000)


def score_separation_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version, the KS separation of class-1 and class-0 holdout scores and where it peaks."""
    return score_separation(_scores(spark, data_dir), [VERSION], "Survived", "probability")


def calibrate_scores_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and probability, the chance of class 1 that the holdout shows for it."""
    found = calibrated_scores(_scores(spark, data_dir), VERSION, "Survived", "probability")
    return found.withColumnRenamed("rows", "holdout_rows")


def auc_gain_over_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version, its AUC gain over the production version on passengers that both scored.

    ``low`` and ``high`` enclose the gain with 95% confidence; a version is better
    if even ``low`` is above 0.  Without a production version there are no rows.
    """
    registry, scores = read_table(spark, data_dir, "model_versions"), _scores(spark, data_dir)
    production = F.lit(registry.filter("stage = 'Production'").agg(F.max(VERSION)).first()[0])
    others = scores.filter(F.col(VERSION) != production).select(VERSION, "PassengerId", "probability")
    base = scores.filter(F.col(VERSION) == production).select("PassengerId", "Survived", F.col("probability").alias("base"))
    gains = auc_gains(others.join(base, "PassengerId"), [VERSION], "Survived", "probability", "base")
    margin = 1.96 * F.col("standard_error")
    return others.select(VERSION).distinct().join(gains, VERSION, "left").select(
        VERSION,
        F.coalesce("rows", F.lit(0)).alias("passengers"),
        F.col("gain").alias("auc_gain"),
        "standard_error",
        (F.col("gain") - margin).alias("low"),
        (F.col("gain") + margin).alias("high"),
        (F.col("gain") - margin > 0).alias("better"),
    )


SEGMENT_COLUMNS = ("Sex", "Embarked", "Title", "Pclass")


def holdout_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every model version among passengers of each sex, port, title and class.

    A missing title, and a passenger that the training file lacks, form a segment without a name.
    """
    passengers = prepare_rows(read_raw(spark, data_dir)[0], None).select("PassengerId", *SEGMENT_COLUMNS)
    scores = _scores(spark, data_dir).select(VERSION, "PassengerId", "Survived", "probability", "prediction")
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("segment")) for c in SEGMENT_COLUMNS])
    rows = scores.join(passengers, "PassengerId", "left").select("*", F.inline(each))
    # NULL keys never join, so the segment takes part as text that tells NULL from every value.
    rows = rows.withColumn("_key", F.coalesce(F.concat(F.lit("="), "segment"), F.lit("")))
    by = [VERSION, "column_name", "_key"]
    metrics = with_class_metrics(confusion_counts(rows, by, "Survived", "prediction"))
    found = metrics.join(roc_auc(rows, by, "Survived", "probability"), by)
    return found.select(
        VERSION,
        "column_name",
        F.when(F.col("_key") != "", F.substring("_key", 2, 2**31 - 1)).alias("segment"),
        F.col("rows").alias("holdout_rows"),
        "positives",
        (F.col("tp") + F.col("fp")).alias("predicted_positives"),
        "accuracy",
        "class1_recall",
        "auc",
    )


def logged_int(col: str) -> F.Column:
    """A logged setting as an integer; NULL unless the text is an optional sign and digits."""
    return F.when(is_integer_text(col), F.col(col).try_cast("int"))


def version_report(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Per version: logged settings and holdout confusion counts, class metrics and AUC.

    The scores are read once: one grouped count per (version, score, predicted
    class) feeds both the confusion counts and the AUC.
    """
    y = F.col("Survived")
    p = F.col("prediction").cast("double") == 1.0
    counts = scores.groupBy(VERSION, "probability", p.alias("_p")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    ).checkpoint(eager=True)
    confusion = counts.groupBy(VERSION).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("_p"), F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("_p"), F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~F.col("_p"), F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~F.col("_p"), F.col("neg")).otherwise(0)).alias("tn"),
    )
    metrics = with_class_metrics(confusion)
    per_score = counts.groupBy(VERSION, "probability").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    auc = auc_from_counts(per_score, [VERSION], "probability").select(VERSION, "auc")
    settings = registry.select(
        VERSION, logged_int("num_trees").alias("num_trees"), logged_int("max_depth").alias("max_depth")
    )
    return (
        metrics.join(auc, VERSION)
        .join(F.broadcast(settings), VERSION, "left")
        .select(
            VERSION, "num_trees", "max_depth", F.col("rows").cast("bigint").alias("holdout_rows"),
            *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
            "accuracy", "class1_precision", "class1_recall", "class1_f1", "auc",
        )
    )


def model_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per registered version, appended to the run table of the workspace."""
    report = version_report(_scores(spark, data_dir), read_table(spark, data_dir, "model_versions"))
    path = workspace(spark, data_dir, "runs", "version_reports")
    write_table(report.withColumn("reported_at", F.current_timestamp()), path, mode="append")
    return report


def choose_champion(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """The version with the highest holdout AUC (ties: highest version) against the current production one."""
    auc = roc_auc(scores, [VERSION], "Survived", "probability").select(VERSION, "auc")
    best = auc.orderBy(F.col("auc").desc_nulls_last(), F.col(VERSION).desc()).limit(1)
    production = registry.filter(F.col("stage") == "Production").agg(
        F.max(VERSION).alias("previous_production")
    )
    return best.crossJoin(production).select(
        VERSION,
        "auc",
        "previous_production",
        F.coalesce(F.col(VERSION) != F.col("previous_production"), F.lit(True)).alias("promoted"),
    )


def promote(registry: DataFrame, champion_version: int) -> DataFrame:
    """Registry with the champion in Production and the former production version Archived.

    Fails if the registry lacks the champion, rather than leave no version in production.
    """
    if registry.filter(F.col(VERSION) == champion_version).isEmpty():
        raise ValueError(f"model version {champion_version} is not in the registry")
    stage = (
        F.when(F.col(VERSION) == F.lit(champion_version), F.lit("Production"))
        .when(F.col("stage") == "Production", F.lit("Archived"))
        .otherwise(F.col("stage"))
    )
    return registry.withColumn("stage", stage)


def promote_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the champion by holdout AUC and write the updated registry to the workspace."""
    registry = read_table(spark, data_dir, "model_versions")
    choice = choose_champion(_scores(spark, data_dir), registry)
    row = choice.first()
    if row is not None:
        updated = promote(registry, row[VERSION])
        write_table(updated, workspace(spark, data_dir, "registry", "model_versions"))
    return choice
