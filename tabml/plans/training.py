"""Training: reproducible splits, the feature pipeline, cross-validated tuning.

Splits and folds are drawn from a hash of the key, so a row's part never
depends on partitioning or row order.  The model is one ``PipelineModel``:
a mean imputer fitted on the raw files (the fill values travel with the
model), one multi-column string indexer, one-hot encoders, the assembler
and a random forest.  Cross-validation fits every (setting, fold) pair
concurrently from a thread pool and scores all validation folds in one
grouped AUC job.
"""

from __future__ import annotations

import logging
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import finite_or_null, group_size, key_bucket
from tabml.operators.metrics import auc_from_counts, confusion_counts, roc_auc, score_counts, with_class_metrics
from tabml.operators.prep import split_by_source, union_by_name
from tabml.plans.preparation import processed_passengers, read_raw
from tabml.session import scratch_dir, workspace
from tabml.sources.tables import files_state, write_table
from tabml.spec import PASSENGERS, FeatureSpec

HOLDOUT_SALT = "42"
FOLD_SALT = "cv-fold"
DEFAULT_GRID = {"numTrees": (10, 20), "maxDepth": (5, 10)}
SEED = 42
# Trees and depth of the forest that is fitted without tuning, to compare inputs or training rows.
FIXED_FOREST = (20, 10)
# Rows per partition of a training set; one tree level is one pass over every partition.
ROWS_PER_FIT_PARTITION = 250_000

_log = logging.getLogger(__name__)


# ---------------------------------------------------------------- splits


def with_holdout_split(df: DataFrame, key: str, holdout_from: int = 80, salt: str = HOLDOUT_SALT) -> DataFrame:
    """Add ``bucket`` (0-99 from the key hash) and ``split_name`` ('holdout' from ``holdout_from`` up, else 'fit')."""
    bucket = key_bucket(key, salt, 100)
    return df.withColumn("bucket", bucket).withColumn(
        "split_name", F.when(F.col("bucket") >= holdout_from, F.lit("holdout")).otherwise(F.lit("fit"))
    )


def with_folds(df: DataFrame, key: str, folds: int = 3, salt: str = FOLD_SALT) -> DataFrame:
    """Add ``fold`` in [0, folds) from a key hash independent of the holdout hash."""
    return df.withColumn("fold", key_bucket(key, salt, folds))


def train_val_split(df: DataFrame, weights: list[float], seed: int = SEED, key: str | None = None) -> list[DataFrame]:
    """Split rows into parts of about the given weights.

    With ``key``, a row's part comes from the hash bucket (0-99) of its key
    salted with the seed, so it never depends on partitioning or row order;
    without one, Spark's ``randomSplit`` is used.
    """
    if key is None:
        return df.randomSplit(weights, seed)
    total = float(sum(weights))
    edges, acc = [], 0.0
    for w in weights:
        acc += w / total
        edges.append(round(acc * 100))
    bucket = key_bucket(key, str(seed), 100)
    parts, low = [], 0
    for high in edges:
        parts.append(df.filter((bucket >= low) & (bucket < high)))
        low = high
    return parts


def hash_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit or holdout part of every labelled passenger, by key hash."""
    train, _ = read_raw(spark, data_dir)
    return with_holdout_split(train.select("PassengerId"), "PassengerId").select(
        "PassengerId", "bucket", "split_name"
    )


def assign_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold of every labelled passenger in the fitted part."""
    train, _ = read_raw(spark, data_dir)
    fit = with_holdout_split(train.select("PassengerId"), "PassengerId").filter("split_name = 'fit'")
    return with_folds(fit, "PassengerId").select("PassengerId", "fold")


# ---------------------------------------------------------------- pipeline


def fit_imputer(raw: DataFrame, spec: FeatureSpec = PASSENGERS) -> PipelineModel:
    """Fill stages fitted on the raw rows, stored at the front of the model.

    Age and Fare take their mean (NULL and NaN skipped); a family size that
    cannot be derived (a count is missing) takes the most frequent one.
    """
    cols = list(spec.impute_mean)
    values = raw.select(
        *[finite_or_null(c).alias(c) for c in cols],
        group_size("SibSp", "Parch").cast("double").alias("FamilySize"),
    )
    means = Imputer(inputCols=cols, outputCols=cols, strategy="mean").fit(values)
    mode = Imputer(inputCols=["FamilySize"], outputCols=["FamilySize"], strategy="mode").fit(values)
    return PipelineModel(stages=[means, mode])


def feature_stages(spec: FeatureSpec = PASSENGERS) -> list:
    """Indexer, one-hot encoder and assembler for the spec's columns.

    Categories are numbered by falling frequency (ties alphabetically);
    unseen values and NULL share the extra last index, which the encoder
    drops, so they encode as all zeros.
    """
    cats = list(spec.categorical)
    indexer = StringIndexer(
        inputCols=cats,
        outputCols=[spec.index_col(c) for c in cats],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[spec.index_col(c) for c in cats],
        outputCols=[spec.vector_col(c) for c in cats],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=list(spec.numeric) + [spec.vector_col(c) for c in cats],
        outputCol="features",
        handleInvalid="keep",
    )
    return [indexer, encoder, assembler]


def forest(num_trees: int, max_depth: int, seed: int = SEED, label: str = "label") -> RandomForestClassifier:
    """Binary random forest: Gini, 32 bins, bootstrap, one row per leaf at least."""
    return RandomForestClassifier(
        featuresCol="features",
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        impurity="gini",
        maxBins=32,
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy="auto",
        minInstancesPerNode=1,
        minInfoGain=0.0,
    )


def build_pipeline(num_trees: int, max_depth: int, seed: int = SEED, spec: FeatureSpec = PASSENGERS) -> Pipeline:
    return Pipeline(stages=feature_stages(spec) + [forest(num_trees, max_depth, seed)])


def fit_model(known: DataFrame, fit_rows: DataFrame, num_trees: int, max_depth: int, seed: int = SEED,
              spec: FeatureSpec = PASSENGERS) -> PipelineModel:
    """A forest fitted on ``fit_rows``, over the categories of all ``known`` training rows.

    Categories carry no label, so rows kept out of the fit may name them; the
    feature vector is then the same as for any other use of those rows.
    """
    features = Pipeline(stages=feature_stages(spec)).fit(known)
    fitted = forest(num_trees, max_depth, seed).fit(features.transform(fit_rows))
    return PipelineModel(stages=[*features.stages, fitted])


def fit_frame(df: DataFrame, spec: FeatureSpec = PASSENGERS, partitions: int | None = None) -> DataFrame:
    """Rows ready for fitting: features, a double label, the key; laid out reproducibly.

    A seeded forest still depends on how rows are partitioned, so rows are
    hash-partitioned by key and sorted within partitions.  The partition
    count follows the row count: tree levels are one job each, and for
    small inputs the per-task overhead outweighs the work, while large
    inputs still spread over many tasks.
    """
    cols = [spec.key] + list(spec.features)
    extra = [c for c in ("fold",) if c in df.columns]
    out = df.select(*cols, *extra, F.col(spec.label).cast("double").alias("label"))
    n = partitions or max(1, -(-out.count() // ROWS_PER_FIT_PARTITION))
    return out.repartition(n, spec.key).sortWithinPartitions(spec.key)


def positive_probability(df: DataFrame) -> F.Column:
    return vector_to_array("probability")[1]


def predictions(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of class 1 and the 0/1 prediction (1 when the probability is above 0.5)."""
    scored = model.transform(df)
    p = positive_probability(scored)
    return scored.select(*keep, p.alias("probability"), F.when(p > 0.5, 1).otherwise(0).alias("prediction"))


def with_imputer(imputer: PipelineModel, fitted: PipelineModel) -> PipelineModel:
    """Prefix a fitted pipeline with the fill stages fitted on the raw files."""
    return PipelineModel(stages=list(imputer.stages) + list(fitted.stages))


# ---------------------------------------------------------------- tuning


def grid_points(grid: dict) -> list[tuple[int, int]]:
    return list(product(grid["numTrees"], grid["maxDepth"]))


def cross_validate(df: DataFrame, grid: dict = DEFAULT_GRID, folds: int = 3, seed: int = SEED,
                   parallelism: int = 12, spec: FeatureSpec = PASSENGERS) -> DataFrame:
    """AUC of every (num_trees, max_depth, fold): fitted on the other folds, scored on the fold.

    ``df`` must carry ``fold``.  The feature stages are fitted once per fold on
    its training part (so vocabularies never see the validation fold); then
    every setting's forest is fitted
    concurrently from a thread pool.  All forests of a fold score its rows in
    one pass, and the score counts go to one stored table, so the grouped AUC
    job over them has one input and as many tasks as its size needs.
    """
    points = grid_points(grid)
    spark = df.sparkSession
    encoded: dict[int, tuple[DataFrame, DataFrame]] = {}

    def encode(k: int) -> None:
        # Every forest of the fold passes over its training rows several times before it has its own binned copy.
        train = df.filter(F.col("fold") != k)
        features = Pipeline(stages=feature_stages(spec)).fit(train)
        fit_part = features.transform(train).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        valid = features.transform(df.filter(F.col("fold") == k)).select("features", "label")
        encoded[k] = (fit_part, valid)

    def fit(task):
        k, (trees, depth) = task
        return forest(trees, depth, seed).fit(encoded[k][0])

    tasks = list(product(range(folds), points))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        try:
            list(pool.map(encode, range(folds)))
            models = dict(zip(tasks, pool.map(fit, tasks)))
        finally:
            for fit_part, _ in encoded.values():
                fit_part.unpersist()

    def scored(k: int) -> DataFrame:
        rows = encoded[k][1]
        for n, point in enumerate(points):
            model = models[k, point].setProbabilityCol(f"_p{n}").setRawPredictionCol("").setPredictionCol("")
            rows = model.transform(rows)
        each = F.array(*[
            F.struct(F.lit(trees).alias("num_trees"), F.lit(depth).alias("max_depth"), F.lit(k).alias("fold"),
                     vector_to_array(F.col(f"_p{n}"))[1].alias("probability"))
            for n, (trees, depth) in enumerate(points)
        ])
        return rows.select("label", F.inline(each))

    by = ["num_trees", "max_depth", "fold"]
    counts = score_counts(union_by_name(*map(scored, range(folds))), by, "label", "probability")
    counts = spark.read.schema(counts.schema).parquet(write_table(counts, scratch_dir(spark)))
    aucs = auc_from_counts(counts, by, "probability").select(*by, "auc")
    aucs = aucs.persist(StorageLevel.MEMORY_AND_DISK)
    aucs.count()
    return aucs


def summarize_grid(fold_aucs: DataFrame) -> DataFrame:
    """Per setting: fold AUCs in fold order, their mean and the single best setting."""
    per = fold_aucs.groupBy("num_trees", "max_depth").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "auc"))), lambda s: s["auc"]).alias("fold_aucs"),
    )
    per = per.withColumn(
        "mean_auc", F.aggregate("fold_aucs", F.lit(0.0), lambda a, x: a + x) / F.size("fold_aucs")
    )
    best = per.orderBy(F.col("mean_auc").desc(), "num_trees", "max_depth").limit(1).select(
        F.col("num_trees").alias("_bt"), F.col("max_depth").alias("_bd")
    )
    return per.crossJoin(best).select(
        F.col("num_trees").cast("int"), F.col("max_depth").cast("int"), "fold_aucs", "mean_auc",
        ((F.col("num_trees") == F.col("_bt")) & (F.col("max_depth") == F.col("_bd"))).alias("is_best"),
    )


@dataclass
class Tuned:
    model: PipelineModel
    num_trees: int
    max_depth: int
    cv_auc: float
    grid: DataFrame
    holdout: DataFrame
    feature_names: list[str]
    fitted_rows: int = 0


def feature_names(model: PipelineModel, spec: FeatureSpec = PASSENGERS) -> list[str]:
    """Names of the vector slots: numeric columns, then '<column>_<category>' per one-hot slot."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    names = list(spec.numeric)
    for c, labels in zip(spec.categorical, indexer.labelsArray):
        names.extend(f"{c}_{v}" for v in labels)
    return names


def tune(labelled: DataFrame, imputer, grid: dict = DEFAULT_GRID, seed: int = SEED,
         spec: FeatureSpec = PASSENGERS, parallelism: int = 4, holdout_keys: DataFrame | None = None,
         keep: tuple[str, ...] = ()) -> Tuned:
    """Tune on the fitted part of ``labelled``, refit the best setting and score the holdout.

    The holdout is the key-hash holdout of ``labelled`` (or the keys in
    ``holdout_keys``) and is never seen by any fit.
    """
    filled = imputer.transform(labelled.filter(F.col(spec.label).isNotNull()))
    split = with_holdout_split(filled, spec.key)
    if holdout_keys is not None:
        marked = holdout_keys.select(spec.key).distinct().withColumn("_h", F.lit(True))
        split = split.join(marked, spec.key, "left").withColumn(
            "split_name", F.when(F.col("_h"), "holdout").otherwise("fit")
        ).drop("_h")
    fit_rows = fit_frame(with_folds(split.filter("split_name = 'fit'"), spec.key), spec)
    fit_rows = fit_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted_rows = fit_rows.count()
        if fitted_rows == 0:
            raise ValueError("labelled input has no rows to fit on")
        _log.info("cross-validating %d settings", len(grid_points(grid)))
        grid_table = summarize_grid(cross_validate(fit_rows, grid, 3, seed, parallelism, spec))
        grid_table = grid_table.persist(StorageLevel.MEMORY_AND_DISK)
        best = grid_table.filter("is_best").first()
        fitted = fit_model(split, fit_rows.drop("fold"), best.num_trees, best.max_depth, seed, spec)
    finally:
        fit_rows.unpersist()
    model = with_imputer(imputer, fitted)
    holdout = split.filter("split_name = 'holdout'").select(spec.key, *spec.features, spec.label, *keep)
    scored = predictions(model, holdout, [spec.key, spec.label, *keep])
    return Tuned(model, best.num_trees, best.max_depth, best.mean_auc, grid_table, scored,
                 feature_names(fitted, spec), fitted_rows)


def holdout_report(tuned: Tuned, spec: FeatureSpec = PASSENGERS) -> DataFrame:
    """One row: chosen settings, CV AUC and holdout AUC, accuracy and class-1 metrics."""
    h = tuned.holdout.withColumn("_g", F.lit(0))
    counts = with_class_metrics(confusion_counts(h, ["_g"], spec.label, "prediction"))
    auc = roc_auc(h, ["_g"], spec.label, "probability").select("_g", "auc", "positives")
    return counts.join(auc, "_g").select(
        F.lit(tuned.num_trees).cast("int").alias("num_trees"),
        F.lit(tuned.max_depth).cast("int").alias("max_depth"),
        F.lit(tuned.cv_auc).cast("double").alias("cv_auc"),
        "auc", "accuracy", "class1_precision", "class1_recall", "class1_f1",
        F.col("rows").alias("holdout_rows"),
        F.col("positives").alias("holdout_positives"),
    )


# ---------------------------------------------------------------- the tuned model of a data folder


@dataclass
class Trained:
    model_path: str
    tuned: Tuned
    report: DataFrame


_TRAINED: dict[tuple[str, ...], Trained] = {}
_TRAIN_LOCK = threading.Lock()


def train_passengers(spark: SparkSession, data_dir: str) -> Trained:
    """Tune, evaluate, save and record the model for ``data_dir``, once per application and state of its files."""
    state = files_state(spark, data_dir, "passenger_train", "passenger_test")
    key = (spark.sparkContext.applicationId, data_dir, state)
    with _TRAIN_LOCK:
        if key in _TRAINED:
            return _TRAINED[key]
        train, test = read_raw(spark, data_dir)
        processed, _ = processed_passengers(spark, data_dir)
        labelled = split_by_source(processed, "train")
        imputer = fit_imputer(union_by_name(train, test))
        tuned = tune(labelled, imputer)
        model_path = workspace(spark, data_dir, "models", state)
        save_model(tuned.model, model_path)
        holdout_path = workspace(spark, data_dir, "models", f"{state}_holdout")
        write_table(tuned.holdout, holdout_path)
        tuned.holdout = spark.read.parquet(holdout_path)
        report = holdout_report(tuned)
        runs = workspace(spark, data_dir, "runs", "training")
        write_table(report.withColumn("recorded_at", F.current_timestamp()), runs, mode="append")
        out = Trained(model_path, tuned, report)
        _TRAINED[key] = out
        return out


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline, replacing the one stored at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline (the production model for scoring)."""
    return PipelineModel.load(path)


def train_tuned_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune by 3-fold CV, refit, evaluate on the holdout, save; one report row."""
    return train_passengers(spark, data_dir).report


def grid_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated AUC of every forest setting of the grid."""
    return train_passengers(spark, data_dir).tuned.grid


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every input slot of the tuned forest, named by column and category."""
    trained = train_passengers(spark, data_dir)
    forest_model = trained.tuned.model.stages[-1]
    values = forest_model.featureImportances.toArray().tolist()
    names = trained.tuned.feature_names
    rows = [(i, names[i], float(values[i])) for i in range(len(values))]
    return spark.createDataFrame(rows, "slot int, feature_name string, importance double")


def fit_forest_fixed_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 20-tree, depth-10 forest fitted on the fitted part, predicting the holdout."""
    processed, _ = processed_passengers(spark, data_dir)
    labelled = with_holdout_split(split_by_source(processed, "train"), PASSENGERS.key)
    fit_rows = fit_frame(labelled.filter("split_name = 'fit'"))
    model = fit_model(labelled, fit_rows, *FIXED_FOREST)
    holdout = labelled.filter("split_name = 'holdout'")
    return predictions(model, holdout, ["PassengerId", "Survived"])
