"""Classification of each well's primary fluid from production data and manual labels."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.keys import extract_well_key
from wellspark.functions.logic import all_not_null
from wellspark.functions.numbers import safe_ratio
from wellspark.operators.columns import union_batches
from wellspark.schemas import GAS, OIL, VOLUME_COLUMNS, WATER
from wellspark.sources.scratch import materialize

FLUIDS = ["gas", "oil", "water"]

_MCF_PER_BARREL_OF_OIL_EQUIVALENT = 6.0


def get_fluid_labels(attributes: DataFrame) -> DataFrame:
    """Return ``well_key`` and ``known_fluid`` for wells whose valid labels all agree."""
    label = F.lower(F.trim("primaryfluid"))
    return (
        attributes.filter(label.isin(FLUIDS))
        .groupBy(extract_well_key("well_key").alias("well_key"))
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("known_fluid"))
        .filter(all_not_null("known_fluid"))
    )


def classify_fluids(
    readings: DataFrame, attributes: DataFrame, num_folds: int = 3
) -> DataFrame:
    """Predict the primary fluid of every well with readings, along with a confidence score.

    Predictions are out-of-fold: each fold is scored by a decision tree trained on the other folds.
    This avoids label leakage, so a high-confidence mismatch is a reason to review the label.
    """
    wells = materialize(
        _features(readings)
        .join(get_fluid_labels(attributes), "well_key", "left")
        .withColumn("fold", F.pmod(F.xxhash64("well_key"), F.lit(num_folds)))
    )
    predictions = union_batches(_predict_fold(wells, fold) for fold in range(num_folds))
    confidence = F.array_max("chances")
    top_class = F.element_at(
        F.lit(FLUIDS), F.array_position("chances", confidence).cast("int")
    )
    return predictions.select(
        "well_key",
        "known_fluid",
        top_class.alias("predicted_fluid"),
        confidence.alias("confidence"),
    )


def _features(readings: DataFrame) -> DataFrame:
    """Build features from means of bounded ratios, robust to spikes and negative corrections."""
    gas, oil, water = (F.greatest(name, F.lit(0.0)) for name in (GAS, OIL, WATER))
    ratios = [
        safe_ratio(oil, oil + gas / _MCF_PER_BARREL_OF_OIL_EQUIVALENT),
        safe_ratio(water, oil + water),
        *(F.when(F.col(name) > 0, 1.0).otherwise(0.0) for name in VOLUME_COLUMNS),
    ]
    is_active = F.greatest(*VOLUME_COLUMNS) > 0
    means = [
        F.coalesce(F.avg(F.when(is_active, ratio)), F.lit(0.0)) for ratio in ratios
    ]
    return (
        readings.filter(all_not_null("well_key"))
        .groupBy(extract_well_key("well_key").alias("well_key"))
        .agg(F.array(*means).alias("features"))
    )


def _predict_fold(wells: DataFrame, fold: int) -> DataFrame:
    wells = wells.withColumn("features", array_to_vector("features"))
    holdout_df = wells.filter(F.col("fold") == fold)
    train_df = wells.filter((F.col("fold") != fold) & all_not_null("known_fluid"))
    if train_df.isEmpty():
        probabilities = F.lit([1 / len(FLUIDS)] * len(FLUIDS))
    else:
        # Declare all classes in the metadata, since some may be missing from the training folds.
        label = (F.array_position(F.lit(FLUIDS), F.col("known_fluid")) - 1.0).alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": FLUIDS}}
        )
        tree = DecisionTreeClassifier(maxDepth=3, maxBins=256, minInfoGain=0.01, seed=1)
        holdout_df = tree.fit(train_df.select(label, "features")).transform(holdout_df)
        probabilities = vector_to_array(F.col("probability"))
    return holdout_df.select("well_key", "known_fluid", probabilities.alias("chances"))
