"""Learned models with Spark ML: actual intensity from the forecast, and the index band from the forecast.

Training and scoring are distributed Spark ML pipelines; the features are
built with DataFrame expressions and one-hot encoders, never in Python loops.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.constants import INTENSITY_INDEX_VALUES, INTENSITY_MAX, INTENSITY_MIN
from gridmetrics.functions.calendar import day_of_week
from gridmetrics.functions.time import parse_period, slot_of_day
from gridmetrics.operators.dedup import first_row_per_key
from gridmetrics.session import shared_dir


def default_cutoff(df: DataFrame, share: float = 0.7) -> date:
    """A cutoff day that puts about `share` of the covered days before it."""
    r = df.agg(F.min("batch_date").alias("a"), F.max("batch_date").alias("b")).first()
    span = (r["b"] - r["a"]).days
    return r["a"] + timedelta(days=max(1, int(round(span * share))))


def national_periods_with_batch(raw_national: DataFrame) -> DataFrame:
    """One national row per period (latest load, then larger actual) with its batch day."""
    pick = F.max(F.struct(F.col("loaded_at").isNotNull(), "loaded_at", F.col("actual").isNotNull(),
                          "actual", F.col("forecast").isNotNull(), "forecast", "batch_date"))
    return (raw_national.groupBy("from_date").agg(pick.alias("p"))
            .select(parse_period("from_date").alias("period_from"), F.col("p.forecast").alias("forecast"),
                    F.col("p.actual").alias("actual"), F.col("p.batch_date").alias("batch_date")))


def actual_from_forecast_model(raw_national: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Predict national actual intensity from forecast, half-hour slot and weekday.

    Trained on periods with an actual, a forecast in the plausible range and a
    batch day before the cutoff; scored on every period with an actual from the cutoff on.
    A ridge regression on the forecast and a smooth daily cycle (sine and
    cosine of the slot) and a weekend flag carries plausible forecasts; a
    forecast outside the plausible range, or missing, is treated as unknown
    and the period gets the mean actual learned for its slot and weekday.
    """
    p = national_periods_with_batch(raw_national)
    cutoff = cutoff or default_cutoff(p)
    slot = slot_of_day("period_from")
    angle = slot * (2 * math.pi / 48)
    p = (p.withColumn("slot", slot).withColumn("weekday", day_of_week(F.to_date("period_from")))
          .withColumn("cycle_sin", F.sin(angle)).withColumn("cycle_cos", F.cos(angle))
          .withColumn("weekend", F.col("weekday").isin(0, 6).cast("double"))
          .withColumn("forecast_d", F.col("forecast").cast("double"))
          .withColumn("label", F.col("actual").cast("double")))
    plausible = F.col("forecast").between(INTENSITY_MIN, INTENSITY_MAX)
    # A missing forecast is not plausible: the period is scored, not dropped.
    is_train = F.col("actual").isNotNull() & F.coalesce(plausible, F.lit(False)) & (F.col("batch_date") < F.lit(cutoff))
    train = p.where(is_train)
    test = p.where(F.col("actual").isNotNull() & (F.col("batch_date") >= F.lit(cutoff)))
    vec = VectorAssembler(inputCols=["forecast_d", "cycle_sin", "cycle_cos", "weekend"], outputCol="features")
    model = Pipeline(stages=[vec, LinearRegression(regParam=0.1, elasticNetParam=0.0)]).fit(train)
    profile = train.groupBy("slot", "weekday").agg(F.avg("label").alias("slot_mean"))
    overall = train.agg(F.avg("label").alias("m")).first()["m"]
    scored = model.transform(test.withColumn("forecast_d", F.coalesce("forecast_d", F.lit(0.0))))
    scored = scored.join(profile, ["slot", "weekday"], "left")
    fallback = F.coalesce(F.col("slot_mean"), F.lit(overall))
    predicted = F.when(F.coalesce(plausible, F.lit(False)), F.col("prediction")).otherwise(fallback)
    return scored.select("period_from", "actual", predicted.alias("predicted"))


def index_classifier(raw_regional: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Learn the intensity index band from the regional forecast with a decision tree.

    Labels come from the first fuel row of each period and region; the tree
    learns the band thresholds on the forecast.  Every period and region from the
    cutoff on gets a row; one without a forecast is given the most frequent band.
    """
    rows = first_row_per_key(raw_regional.select("from_date", "regionid", "fuel", "forecast",
                                                 "intensity_index", "batch_date"),
                             ["from_date", "regionid"], ["fuel", "forecast", "intensity_index", "batch_date"])
    shared_dir(raw_regional.sparkSession)
    rows = rows.drop("fuel").checkpoint(eager=True)  # fitting reads the rows again and again
    usable = F.col("forecast").isNotNull() & F.col("intensity_index").isin(*INTENSITY_INDEX_VALUES)
    cutoff = cutoff or default_cutoff(rows.where(usable))
    rows = rows.withColumn("forecast_d", F.coalesce(F.col("forecast").cast("double"), F.lit(0.0)))
    train = rows.where(usable & (F.col("batch_date") < F.lit(cutoff)))
    test = rows.where(F.col("batch_date") >= F.lit(cutoff))
    labels = StringIndexer(inputCol="intensity_index", outputCol="label", stringOrderType="alphabetAsc")
    vec = VectorAssembler(inputCols=["forecast_d"], outputCol="features")
    tree = DecisionTreeClassifier(maxDepth=6, maxBins=1024, minInstancesPerNode=3)
    model = Pipeline(stages=[labels, vec, tree]).fit(train)
    names = model.stages[0].labels
    commonest = train.agg(F.mode("intensity_index", deterministic=True)).first()[0]
    scored = model.stages[2].transform(model.stages[1].transform(test))
    band = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int") + 1)
    predicted = F.when(F.col("forecast").isNull(), F.lit(commonest)).otherwise(band)
    return scored.select("from_date", "regionid", "intensity_index", predicted.alias("predicted"))
