"""Per-vehicle predictions. One fifth of the crashes is held out as a test set."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    expr,
    lit,
    regexp_substr,
    trim,
    upper,
)

from wreckoner.functions import conditions, labels
from wreckoner.operators.skew import skew_join
from wreckoner.plans.vehicles import aggregate_per_vehicle, risk_indicators
from wreckoner.schema import UNIT_KEY
from wreckoner.sources.scratch import materialize

_NUM_HASHED_FEATURES = 2**12
_NON_FEATURE_COLUMNS = (*UNIT_KEY, "hurt", "held_out")


def _is_holdout() -> Column:
    """Flag holdout rows by crash to avoid leakage between vehicles in the same crash."""
    return col("crash_id") % 5 == 0


def build_injury_features(units: DataFrame) -> DataFrame:
    """Return one row per vehicle with its features, ``hurt`` label and ``held_out`` flag."""
    first_damage, second_damage = (
        conditions.damage_level_including_zero(f"veh_dmag_scl_{n}_id") for n in (1, 2)
    )
    style = conditions.null_if_unknown("veh_body_styl_id", labels.UNKNOWN_BODY_STYLES)
    return aggregate_per_vehicle(
        units,
        conditions.any_true(conditions.has_casualty()).alias("hurt"),
        F.max(first_damage).cast("string").alias("first_damage"),
        F.max(second_damage).cast("string").alias("second_damage"),
        # The style is feature-hashed later anyway, and a numeric value allows hash aggregation.
        F.min(crc32(upper(trim(style)))).cast("string").alias("style"),
        *(
            conditions.any_true(flag).alias(name)
            for name, flag in risk_indicators().items()
        ),
    ).withColumn("held_out", _is_holdout())


def train_injury_model(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the training split of the ``build_injury_features`` output.

    Vehicles with the same features and label are aggregated into one weighted example. Features
    are hashed, so missing or unseen values need no special handling when scoring.
    """
    feature_columns = [
        name for name in features_df.columns if name not in _NON_FEATURE_COLUMNS
    ]
    train_df = (
        features_df.filter("NOT held_out")
        .groupBy(*feature_columns, col("hurt").cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    # A pseudocount of 0.5 per class keeps the fit defined on single-class or empty data.
    prior_df = features_df.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 0.5D AS weight"
    )
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=feature_columns,
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
            ),
            LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4),
        ]
    )
    return pipeline.fit(train_df.unionByName(prior_df, allowMissingColumns=True))


def score_injury_risk(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict the casualty probability, ``risk``, for each row from ``build_injury_features``."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(features_df).select(
        *_NON_FEATURE_COLUMNS, risk.alias("risk")
    )


def body_style_imputation(units: DataFrame) -> DataFrame:
    """Return each vehicle's known body style, if any, and its predicted style.

    The prediction is the most frequent style for the vehicle's model, identified by the first five
    VIN characters. Unseen models fall back to the mode for the make, then to the global mode.
    """
    style = conditions.null_if_unknown("veh_body_styl_id", labels.UNKNOWN_BODY_STYLES)
    vin = conditions.null_if_unknown("vin", labels.UNKNOWN_LABELS)
    make = conditions.null_if_unknown("veh_make_id", labels.UNKNOWN_LABELS)
    vehicles_df = aggregate_per_vehicle(
        units,
        F.min(style).alias("known_style"),
        F.min(regexp_substr(upper(vin), lit(r"\A[A-Z0-9]{5}"))).alias("model"),
        F.min(upper(trim(make))).alias("make"),
    ).withColumn("held_out", _is_holdout())
    vehicles_df = materialize(vehicles_df, "vehicles")

    modes_df = (
        vehicles_df.filter("known_style IS NOT NULL AND NOT held_out")
        .selectExpr(
            "stack(3, 'model', model, 'make', make, 'any', '') AS (clue, value)",
            "known_style",
        )
        .groupBy("clue", "value", "known_style")
        .count()
        .groupBy("clue", "value")
        .agg(expr("min_by(known_style, struct(-count, known_style)) AS style"))
    )
    modes_df = materialize(modes_df, "style-rules")
    joined_df = vehicles_df
    for join_key in ("model", "make"):
        lookup_df = modes_df.filter(col("clue") == join_key).selectExpr(
            f"value AS {join_key}", f"style AS style_of_{join_key}"
        )
        joined_df = skew_join(
            joined_df, lookup_df, [join_key], "left", sample_from=vehicles_df
        )
    global_mode = modes_df.filter("clue = 'any'").agg(F.min("style")).scalar()
    predicted = coalesce("style_of_model", "style_of_make", global_mode)
    return joined_df.select(
        *UNIT_KEY, "known_style", "held_out", predicted.alias("predicted_style")
    )
