"""Train a classifier on hand-labelled paths to separate scanners from real pages and show where rules need updating.

The model is a logistic regression over hashed path tokens. Tokenization is the first pipeline stage, so the saved
model needs only raw paths as input.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, bool_or, col, count, lit

from edgetally.functions.categories import DEFAULT_RULES, Rule, is_spam
from edgetally.functions.times import as_utc, to_timestamp_column
from edgetally.operators.reports import classify
from edgetally.operators.skew import spread
from edgetally.sources.scratch import ScratchFolder
from edgetally.sources.versions import Versions

NUM_FEATURES = 2**16
SCORE_THRESHOLD = 0.5

# Three token types per path: character trigrams; 4-grams of its vowel/consonant/digit pattern, which distinguish
# random strings from words; and whole words, each with its leading delimiter.
_TOKENIZE_SQL = r"""
    SELECT *, concat(
        regexp_extract_all(concat('^', path, '$'), '(?s)(?=(.{3})).', 1),
        regexp_extract_all(
            translate(concat('^', lower(path), '$'),
                'aeioubcdfghjklmnpqrstvwxyz0123456789', 'VVVVVCCCCCCCCCCCCCCCCCCCCCDDDDDDDDDD'),
            '(?s)(?=(.{4})).', 1),
        regexp_extract_all(concat('^', path), r'\^?[/.][^/.]*', 0)
    ) AS pieces
    FROM __THIS__
"""


def _is_training_label(cutoff: datetime) -> Column:
    return col("is_scanner").isNotNull() & (
        col("labeled_at") < to_timestamp_column(cutoff)
    )


def train(labels: DataFrame, cutoff: datetime, location: str) -> None:
    """Fit and publish a model on the labels assigned before ``cutoff``, including duplicate and conflicting ones."""
    spark = labels.sparkSession
    training_df = (
        labels.filter(_is_training_label(cutoff))
        .groupBy("path", col("is_scanner").cast("double").alias("label"))
        .agg(count("*").alias("verdicts"))
    )
    stages = [
        SQLTransformer(statement=_TOKENIZE_SQL),
        HashingTF(
            inputCol="pieces",
            outputCol="present",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(
            weightCol="verdicts",
            family="binomial",
            regParam=3e-4,
            standardization=False,
            maxIter=30,
        ),
    ]
    with ScratchFolder(spark) as scratch:
        training_df = scratch.materialize(training_df)
        if training_df.isEmpty():
            raise ValueError(
                f"there are no verdicts from before {cutoff} to learn from"
            )
        model = Pipeline(stages=stages).fit(training_df)
    versions = Versions(spark, location)
    write_id = versions.new_write()
    model.save(versions.data / write_id)
    versions.publish({"write": write_id, "cutoff": as_utc(cutoff).isoformat()})


def score_paths(
    facts: DataFrame,
    labels: DataFrame,
    location: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Score every distinct archived or labelled path with the published model, and add its rule-based category."""
    versions = Versions(facts.sparkSession, location)
    model = PipelineModel.load(versions.data / versions.current["write"])
    in_training_set = _is_training_label(
        datetime.fromisoformat(versions.current["cutoff"])
    )
    paths = (
        labels.select("path", in_training_set.alias("trained_on"))
        .union(facts.select("path", lit(False)))
        .groupBy("path")
        .agg(bool_or("trained_on").alias("trained_on"))
    )
    predictions = model.transform(classify(spread(paths, "path"), rules))
    scored_df = predictions.withColumn("score", vector_to_array(col("probability"))[1])
    return scored_df.select(
        "path",
        "category",
        "trained_on",
        "score",
        (col("score") >= SCORE_THRESHOLD).alias("flagged"),
    )


def held_out_accuracy(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and the rules on labelled paths outside the training set."""
    label = col("is_scanner")
    holdout_df = labels.filter(label.isNotNull()).join(
        scores.filter(~col("trained_on")), "path"
    )
    return holdout_df.agg(
        count("*").alias("labels"),
        avg((col("flagged") == label).cast("int")).alias("model_accuracy"),
        avg((is_spam() == label).cast("int")).alias("rules_accuracy"),
    )
