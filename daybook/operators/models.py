"""Models learned from the diary: working status and time-use profiles.

Both use Spark ML estimators, which train by distributed passes over the
partitions (no data is collected to the driver) and score with built-in
column expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import null_propagating_sum
from daybook.operators.classify import Classification
from daybook.session import scratch_dir
from daybook.spec import ID_COLUMN, MEASURE_COLUMNS, is_activity

# Examples that one task holds in memory while a tree is trained.
EXAMPLES_PER_TASK = 200_000

WORKING = "working"
NOT_WORKING = "not working"


def classifier_examples(survey: DataFrame, classification: Classification) -> DataFrame:
    """Labelled examples: status 1-4, no null activity field.

    Features are the activity minutes and the diary day, plus category
    totals derived from those minutes (which a tree can split on directly).
    """
    acts = [c for c in survey.columns if is_activity(c)]
    all_present = null_propagating_sum(acts).isNotNull()
    status = F.col("telfs")
    rows = survey.where(status.between(1, 4) & all_present)
    return rows.select(
        F.col(ID_COLUMN).cast("bigint").alias(ID_COLUMN),
        F.when(status <= 2, F.lit(WORKING)).otherwise(F.lit(NOT_WORKING)).alias("label"),
        F.when(status <= 2, F.lit(1.0)).otherwise(F.lit(0.0)).alias("_y"),
        F.coalesce(F.col("tudiaryday"), F.lit(0)).cast("double").alias("tudiaryday"),
        *[F.col(c).cast("double").alias(c) for c in acts],
        *[
            null_propagating_sum(cols).cast("double").alias(f"_{cat}_min")
            for cat, cols in classification.categories.items()
        ],
    )


def is_held_out(tucaseid: F.Column) -> F.Column:
    """Examples whose id ends in digit 0 are held out for evaluation."""
    return (tucaseid % 10) == 0


def working_status_classifier(
    survey: DataFrame, classification: Classification, max_depth: int = 6, seed: int = 7
) -> DataFrame:
    """Train on examples whose id does not end in 0; predict the held-out ones.

    Output: tucaseid, label, predicted for every held-out example.
    """
    examples = classifier_examples(survey, classification)
    features = [c for c in examples.columns if c not in (ID_COLUMN, "label", "_y")]
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    tree = DecisionTreeClassifier(
        featuresCol="_features", labelCol="_y", maxDepth=max_depth, seed=seed, maxBins=64
    )
    training = examples.where(~is_held_out(F.col(ID_COLUMN)))
    if training.isEmpty():  # nothing to learn from, so nothing is predicted
        return examples.select(ID_COLUMN, "label", F.lit(None).cast("string").alias("predicted")).limit(0)
    # Files of a few MB can hold millions of rows, so tasks get examples by number, as sparse vectors.
    tasks = survey.count() // EXAMPLES_PER_TASK + 1
    vectors = assembler.transform(training).select("_features", "_y")
    model = tree.fit(vectors.repartition(tasks) if tasks > 1 else vectors)
    scored = model.transform(assembler.transform(examples.where(is_held_out(F.col(ID_COLUMN)))))
    return scored.select(
        ID_COLUMN,
        "label",
        F.when(F.col("prediction") >= 0.5, F.lit(WORKING)).otherwise(F.lit(NOT_WORKING)).alias(
            "predicted"
        ),
    )


def work_rule_prediction() -> F.Column:
    """Baseline over :func:`classifier_examples`: working when work minutes are above zero."""
    return F.when(F.col("_work_min") > 0, F.lit(WORKING)).otherwise(F.lit(NOT_WORKING))


def time_use_clusters(summary: DataFrame, k: int = 4, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """K-means over (primaryNeeds, work, other) hours of complete summary rows.

    Returns (assignments, profiles): every complete row with its cluster,
    and per cluster its size, share of rows and mean hours.
    """
    # Training and scoring read the summary several times, so its hours are added up once and stored.
    path = scratch_dir(summary.sparkSession, "summary")
    summary.write.parquet(path)
    stored = summary.sparkSession.read.schema(summary.schema).parquet(path)
    rows = stored.where(
        F.col("primaryNeeds").isNotNull() & F.col("work").isNotNull() & F.col("other").isNotNull()
    )
    assembler = VectorAssembler(inputCols=list(MEASURE_COLUMNS), outputCol="_features")
    kmeans = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=40)
    if rows.isEmpty():
        assigned = rows.withColumn("cluster", F.lit(0))
    else:
        assigned = Pipeline(stages=[assembler, kmeans]).fit(rows).transform(rows).drop("_features")
    profiles = (
        assigned.groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("respondents"), *[F.avg(m).alias(m) for m in MEASURE_COLUMNS])
        .select(
            F.col("cluster").cast("int").alias("cluster"),
            F.col("respondents").cast("bigint").alias("respondents"),
            # k rows only: the window over all of them is tiny.
            (F.col("respondents") / F.sum("respondents").over(Window.partitionBy())).alias("share"),
            *MEASURE_COLUMNS,
        )
        .orderBy("cluster")
    )
    return assigned, profiles
