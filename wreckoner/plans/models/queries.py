"""Entry points for the models.

``options`` are forwarded to the function of the same name in this package. ``output`` is the
output directory and defaults to a new scratch directory.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wreckoner.errors import InputError
from wreckoner.plans.models import effects, predictions, zip_codes
from wreckoner.sources import storage
from wreckoner.sources.scratch import materialize, new_scratch_path
from wreckoner.sources.tables import read_table, read_tables


def injury_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Train and save an injury risk model, then score every vehicle.

    The model is saved as ``<output>/injury_risk_model``. Pass that path as ``model`` to score
    other vehicles without retraining.
    """
    features_df = predictions.build_injury_features(
        read_table(spark, data_dir, "units")
    )
    if model:
        return predictions.score_injury_risk(PipelineModel.load(model), features_df)

    model_path = storage.child(
        output or new_scratch_path(spark, "model"), "injury_risk_model"
    )
    if storage.exists(spark, model_path):
        raise InputError(
            f"a model is already saved at {model_path}; choose another output"
        )
    features_df = materialize(features_df, "features")
    trained_model = predictions.train_injury_model(features_df)
    trained_model.save(model_path)
    return predictions.score_injury_risk(trained_model, features_df)


def body_style_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every vehicle's body style, to impute unknowns that the style analyses would drop."""
    return predictions.body_style_imputation(read_table(spark, data_dir, "units"))


def fatality_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fatality odds ratios for alcohol, speed, motorcycles, night and age."""
    return effects.fatality_odds_ratios(read_table(spark, data_dir, "units"))


def make_damage_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate makes by how often they are less damaged, adjusting for the other vehicle's make."""
    return effects.make_damage_strength(read_table(spark, data_dir, "units"))


def alcohol_zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed alcohol rates per ZIP code, adjusting for volume and sampling noise."""
    units, persons = read_tables(spark, data_dir, "units", "persons")
    return zip_codes.alcohol_zip_hotspots(units, persons)


def zip_risk_segments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster home ZIP codes into four segments by alcohol, speed and insurance."""
    units, persons = read_tables(spark, data_dir, "units", "persons")
    return zip_codes.zip_risk_segments(units, persons, **options)
