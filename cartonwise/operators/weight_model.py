"""Filling missing parcel weights with a learned model instead of the group mode.

Two linear regressions (Spark ML, fitted with distributed aggregation) predict weight from the
parcel's box (sorted dims, volume, dim sum), pack quantity and the supplier's spec weight and
volume. The first serves SKUs and units without any measured weight. The second also knows the median
weight of the SKU and unit, and learns how the box moves a parcel away from it; weights keyed several times
too high or low do not train it. Rows without a weight get the prediction, floored at a small positive
weight. ``holdout_error`` compares both with the mode on rows held out of training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonwise.operators.cleaning import zero_to_null

FEATURES = ["height", "length", "width", "volume", "dim_sum", "uom_qty", "spec_weight", "spec_volume"]
MIN_WEIGHT = 0.01


def weight_features(df: DataFrame) -> DataFrame:
    """Numeric features of each parcel; missing values become 0."""
    dims = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("height", "length", "width")]
    spec = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("spec_height", "spec_length", "spec_width")]
    return df.withColumns(
        {
            "_f_height": dims[0],
            "_f_length": dims[1],
            "_f_width": dims[2],
            "_f_volume": dims[0] * dims[1] * dims[2],
            "_f_dim_sum": dims[0] + dims[1] + dims[2],
            "_f_uom_qty": F.coalesce(F.col("uom_qty"), F.lit(1.0)),
            "_f_spec_weight": F.coalesce(F.col("spec_weight"), F.lit(0.0)),
            "_f_spec_volume": spec[0] * spec[1] * spec[2],
        }
    )


def with_usual(df: DataFrame, usual: DataFrame) -> DataFrame:
    """Adds ``_f_usual``, the median weight of the row's SKU and unit, NULL if none was measured."""
    same = F.col("sku").eqNullSafe(F.col("_u_sku")) & F.col("uom_norm").eqNullSafe(F.col("_u_norm"))
    return df.join(usual, same, "left").drop("_u_sku", "_u_norm")


class WeightModel:
    def __init__(self, train: DataFrame):
        measured = train.filter(F.col("weight").isNotNull())
        self.usual = measured.groupBy(F.col("sku").alias("_u_sku"), F.col("uom_norm").alias("_u_norm")).agg(F.median("weight").alias("_f_usual"))
        rows = weight_features(with_usual(measured, self.usual))
        self.general = self._fit(rows, FEATURES, "_general")
        near = F.col("weight").between(F.col("_f_usual") / 2, F.col("_f_usual") * 2)
        self.specific = self._fit(rows.filter(near), [*FEATURES, "usual"], "_specific")

    @staticmethod
    def _fit(rows: DataFrame, features: list[str], name: str) -> PipelineModel:
        assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol=f"{name}_features", handleInvalid="keep")
        regression = LinearRegression(featuresCol=f"{name}_features", labelCol="weight", predictionCol=name, regParam=0.01)
        return Pipeline(stages=[assembler, regression]).fit(rows)

    def predict(self, df: DataFrame) -> DataFrame:
        scored = self.specific.transform(self.general.transform(weight_features(with_usual(df, self.usual))))
        chosen = F.when(F.col("_f_usual").isNull(), F.col("_general")).otherwise(F.col("_specific"))
        return scored.withColumn("_predicted", F.greatest(chosen, F.lit(MIN_WEIGHT)))


def weight_model_imputation(latest: DataFrame) -> DataFrame:
    """Zeros become NULL; a missing weight takes the model's prediction (``weight_source`` says which)."""
    rows = zero_to_null(latest)
    scored = WeightModel(rows).predict(rows)
    return scored.select(
        "tracking", "sku", "uom_norm",
        F.coalesce(F.col("weight"), F.col("_predicted")).alias("weight"),
        F.when(F.col("weight").isNotNull(), F.lit("measured")).otherwise(F.lit("model")).alias("weight_source"),
        "height", "length", "width",
    )


def holdout_error(latest: DataFrame, every: int = 5) -> DataFrame:
    """Mean absolute error of the model and of the group mode on held-out measured weights.

    Parcels billed on a day of the month divisible by ``every`` are held out. One row for those whose
    group has training rows, and one for the others, which have no mode.
    """
    rows = zero_to_null(latest).filter(F.col("weight").isNotNull())
    held = F.coalesce(F.dayofmonth("tran_ts") % every == 0, F.lit(False))
    train, test = rows.filter(~held), rows.filter(held)
    modes = train.groupBy("sku", "uom_norm").agg(F.mode("weight", deterministic=True).alias("_mode"))
    modes = modes.withColumnsRenamed({"sku": "_sku", "uom_norm": "_norm"})
    scored = WeightModel(train).predict(test)
    scored = scored.join(modes, F.col("sku").eqNullSafe(F.col("_sku")) & F.col("uom_norm").eqNullSafe(F.col("_norm")), "left")
    return scored.groupBy(F.col("_mode").isNotNull().alias("has_mode")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("_mode") - F.col("weight"))).alias("mode_error"),
        F.avg(F.abs(F.col("_predicted") - F.col("weight"))).alias("model_error"),
    )
