"""Learning each customer's probability of default from their attributes.

A Spark ML pipeline: text attributes are hashed into a feature vector of fixed
width, so no list of their values is ever gathered (NULL has a place of its own);
numeric attributes get a missing-value indicator beside them (the value itself
then stands at 0); a logistic regression is fit on the labelled rows with odd ID
and every row with an ID is scored.  Fitting is distributed (tree aggregation of gradients), and the
intercept keeps the mean prediction on the observed default rate.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.operators.ranking import roc_area
from quipu.plans.credit import credit_rows

CATEGORICAL = ["NIVEL_EDUCATIVO", "SEXO", "CATEGORIA_EMPLEO", "ESTADO_CIVIL", "NUMERO_ENTIDADES"]
NUMERIC = [
    "EXPERIENCIA_LABORAL",
    "EDAD",
    "UTILIZACION_TARJETAS",
    "NUM_ENT_W",
    "EDUC_W",
    "EXP_LAB_W",
    "EDAD_W",
    "UTIL_TC_W",
]


def feature_frame(rows: DataFrame) -> DataFrame:
    """Rows with ``label`` (NULL when unlabelled), text features without NULL,
    numeric features as double and one NULL indicator per numeric feature."""
    out = rows.withColumn(
        "label",
        F.when(F.col("DEFAULT") == "1", 1.0).when(F.col("DEFAULT") == "0", 0.0),
    )
    for c in CATEGORICAL:
        out = out.withColumn(f"_txt_{c}", F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")))
    for c in NUMERIC:
        # With the indicator beside it, any constant stands in for a missing
        # value in a linear model: the indicator's weight absorbs it.
        out = out.withColumn(f"_num_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0))).withColumn(
            f"_nul_{c}", F.col(c).isNull().cast("double")
        )
    return out


# Width of the hashed feature vector: far more places than the attributes have values.
FEATURE_WIDTH = 1 << 12


def default_pipeline() -> Pipeline:
    inputs = [*[f"_txt_{c}" for c in CATEGORICAL], *[f"_num_{c}" for c in NUMERIC], *[f"_nul_{c}" for c in NUMERIC]]
    stages = [
        FeatureHasher(inputCols=inputs, outputCol="_features", numFeatures=FEATURE_WIDTH),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.001, maxIter=100, tol=1e-4),
    ]
    return Pipeline(stages=stages)


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row with an ID, with ``label`` and ``p_default``, the
    model fit on the odd-ID labelled rows (NULL when there are none)."""
    rows = feature_frame(credit_rows(spark, data_dir).where(F.col("ID").isNotNull()))
    training = rows.where(F.col("label").isNotNull() & (F.pmod("ID", F.lit(2)) == 1))
    # The fit passes over the training rows several times (indexing and the
    # optimiser's iterations); keep them parsed for the duration of the fit.
    training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if training.isEmpty():
            return rows.withColumn("p_default", F.lit(None).cast("double"))
        model = default_pipeline().fit(training)
    finally:
        training.unpersist()
    scored = model.transform(rows)
    return scored.withColumn("p_default", vector_to_array(F.col("probability"))[1])


def default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """``p_default`` for every customer row with an ID, fit on odd-ID labelled rows."""
    return scored_rows(spark, data_dir).select("file_name", "line_no", "ID", "p_default")


def model_quality_by_segment(spark: SparkSession, data_dir: str, segment: str = "NIVEL_EDUCATIVO") -> DataFrame:
    """Held-out quality of the learned probability of default per segment.

    Over labelled rows with even ID (not used for fitting): customers, defaults,
    observed default rate, mean ``p_default`` and the exact area under the ROC
    curve (NULL for segments with defaults only or none).
    """
    held_out = scored_rows(spark, data_dir).where(F.col("label").isNotNull() & (F.col("ID") % 2 == 0))
    held_out = held_out.select(F.col(segment).alias("_segment"), "label", "p_default")
    totals = held_out.groupBy("_segment").agg(
        F.count("*").alias("clientes"),
        F.sum("label").cast("long").alias("defaults"),
        F.avg("label").alias("tasa_default"),
        F.avg("p_default").alias("p_media"),
    )
    areas = roc_area(held_out, "_segment", "p_default", F.col("label") == 1).withColumnRenamed("_segment", "_of")
    joined = totals.join(areas, F.col("_segment").eqNullSafe(F.col("_of")), "left")
    return joined.select(F.col("_segment").alias(segment), "clientes", "defaults", "tasa_default", "p_media", "auc")
