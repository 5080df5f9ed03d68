"""Declared schemas of the raw passenger tables, the request log and the registry.

Declaring the schema skips inference (one less scan per read) and pins the
types every later stage relies on.
"""

from pyspark.sql import types as T

PASSENGER_FIELDS = [
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("Pclass", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()),
    T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
]

PASSENGER_TRAIN = T.StructType(PASSENGER_FIELDS)
PASSENGER_TEST = T.StructType([f for f in PASSENGER_FIELDS if f.name != "Survived"])
PASSENGER_BATCHES = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("loaded_at", T.TimestampType())]
    + PASSENGER_FIELDS
    + [T.StructField("recorded_at", T.TimestampType())]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

HOLDOUT_SCORES = T.StructType(
    [
        T.StructField("model_version", T.IntegerType()),
        T.StructField("PassengerId", T.LongType()),
        T.StructField("Survived", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("model_version", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("stage", T.StringType()),
        T.StructField("num_trees", T.StringType()),
        T.StructField("max_depth", T.StringType()),
        T.StructField("n_features", T.IntegerType()),
    ]
)

# The ten typed fields of a scoring record, in the order errors are reported.
RECORD = T.StructType(
    [
        T.StructField("Pclass", T.IntegerType()),
        T.StructField("Sex", T.StringType()),
        T.StructField("Age", T.DoubleType()),
        T.StructField("SibSp", T.IntegerType()),
        T.StructField("Parch", T.IntegerType()),
        T.StructField("Fare", T.DoubleType()),
        T.StructField("Embarked", T.StringType()),
        T.StructField("FamilySize", T.IntegerType()),
        T.StructField("IsAlone", T.IntegerType()),
        T.StructField("Title", T.StringType()),
    ]
)

TABLES = {
    "passenger_train": PASSENGER_TRAIN,
    "passenger_test": PASSENGER_TEST,
    "passenger_batches": PASSENGER_BATCHES,
    "score_requests": SCORE_REQUESTS,
    "holdout_scores": HOLDOUT_SCORES,
    "model_versions": MODEL_VERSIONS,
}
