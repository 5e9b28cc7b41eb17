"""Learned anomaly detection of landed values against each company's own history.

Amounts grow and shrink multiplicatively, so magnitudes are compared on a
log scale, log10(1 + |x|): a tenfold jump is one unit. The model is fitted
per (ticker, statement_type, metric_name) on stored facts: a robust centre
(median magnitude) and scale (1.4826 × median absolute deviation, or
1.2533 × mean absolute deviation when the median deviation is 0), never
below ``min_scale`` so that a very steady history does not turn ordinary
growth into an alarm, plus whether the history ever changed sign. A landed
value's score is its magnitude's distance from the centre in scale units (a
modified z-score). It is flagged when the score passes the threshold, or
when its sign differs from a history that never changed sign (a revenue
turning negative), while flows that swing between signs are judged by size
alone. Medians come from percentile
sketches merged across partitions, so a company with a long history never
needs its values gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MODEL_KEYS = ("ticker", "statement_type", "metric_name")
MAD_TO_SIGMA = 1.4826
MEAN_AD_TO_SIGMA = 1.2533
# Smallest scale, in log10 units: about a 26 % change counts as one unit at least.
MIN_SCALE = 0.1


def magnitude(value):
    return F.log10(F.lit(1.0) + F.abs(value.cast("double")))


def fit(history: DataFrame, accuracy: int = 10_000, min_scale: float = MIN_SCALE) -> DataFrame:
    """Per model key: history_count, center, scale (log units). ``history`` has the keys and metric_value."""
    by_key = Window.partitionBy(*MODEL_KEYS)
    value = magnitude(F.col("metric_value"))
    sign = F.signum(F.col("metric_value").cast("double"))
    centred = history.select(*MODEL_KEYS, value.alias("v"), sign.alias("sign"),
                             F.percentile_approx(value, 0.5, accuracy).over(by_key).alias("center"))
    model = centred.groupBy(*MODEL_KEYS).agg(
        F.count(F.lit(1)).alias("history_count"), F.first("center").alias("center"),
        F.min(F.when(F.col("sign") != 0, F.col("sign"))).alias("low_sign"),
        F.max(F.when(F.col("sign") != 0, F.col("sign"))).alias("high_sign"),
        F.percentile_approx(F.abs(F.col("v") - F.col("center")), 0.5, accuracy).alias("mad"),
        F.avg(F.abs(F.col("v") - F.col("center"))).alias("mean_ad"))
    spread = (F.when(F.col("mad") > 0, F.col("mad") * MAD_TO_SIGMA)
              .when(F.col("mean_ad") > 0, F.col("mean_ad") * MEAN_AD_TO_SIGMA)
              .otherwise(F.lit(0.0)))
    scale = F.greatest(spread, F.lit(min_scale))
    steady = F.when(F.col("low_sign") == F.col("high_sign"), F.col("low_sign"))
    return model.select(*MODEL_KEYS, "history_count", "center", scale.alias("scale"),
                        steady.cast("int").alias("steady_sign"))


def score(landed: DataFrame, model: DataFrame, threshold: float = 3.5, min_history: int = 4) -> DataFrame:
    """Score landed facts; flags need at least ``min_history`` stored values of the same metric."""
    joined = landed.join(model, list(MODEL_KEYS), "left")
    distance = F.abs(magnitude(F.col("metric_value")) - F.col("center"))
    z = distance / F.col("scale")
    enough = F.coalesce(F.col("history_count"), F.lit(0)) >= min_history
    sign = F.signum(F.col("metric_value").cast("double"))
    sign_break = F.coalesce((sign != 0) & (sign != F.col("steady_sign")), F.lit(False))
    flagged = enough & (F.coalesce(z > threshold, F.lit(False)) | sign_break)
    return joined.select(
        "payload_id", "ticker", "statement_type", "fiscal_date_ending", "metric_name", "metric_value",
        F.coalesce("history_count", F.lit(0)).cast("bigint").alias("history_count"), "center", "scale",
        z.alias("score"), flagged.alias("is_anomaly"))
