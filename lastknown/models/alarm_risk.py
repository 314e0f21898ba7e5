"""Predict the probability that a refrigerated container's next reading raises an alarm, based on its history."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    least,
    lit,
    size,
    try_divide,
)

from lastknown.functions.clock import moment
from lastknown.functions.columns import (
    APPENDED_AT,
    LOG_ORDER,
    OFFSET,
    PARTITION,
    SENSOR_ID,
)
from lastknown.models.linear import INPUTS, linear_score, build_training_set
from lastknown.operators.as_of import as_of_join, running_latest
from lastknown.operators.projection import drop_null_ids
from lastknown.operators.timeline import running_max
from lastknown.session import checkpoint_dataframe
from lastknown.sources.folders import Folder

logger = logging.getLogger(__name__)

# Each feature's plausible range, and the default imputed until a container has reported it.
FEATURES = {
    "prior_battery_pct": (0.0, 100.0, 70.0),
    "prior_alarm": (0.0, 1.0, 0.0),
    "prior_probe_mean": (-60.0, 60.0, 4.0),
    "days_since_service": (0.0, 1000.0, 100.0),
}


def predict_alarms(log: DataFrame, test_from: date, folder: Folder) -> DataFrame:
    """Train on the records appended before ``test_from``, and predict the alarm ``risk`` for those from then on.

    Each prediction uses strictly earlier records only. The model and its ROC AUC are saved to ``folder``.
    """
    examples = checkpoint_dataframe(_build_examples(log))
    is_test = col(APPENDED_AT) >= moment(test_from)
    defaults = [default for _, _, default in FEATURES.values()]
    training = build_training_set(
        examples.filter(~is_test),
        col("alarm"),
        prior=[(defaults, 0.0), (defaults, 1.0)],
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(training)
    model.save((folder / "model").path)

    risk = 1 / (1 + exp(-linear_score(model)))
    scored = examples.filter(is_test).withColumns(
        {"risk": risk, "label": col("alarm").cast("double")}
    )
    metrics = {
        "roc_area": BinaryClassificationEvaluator(
            rawPredictionCol="risk", numBins=0
        ).evaluate(scored)
    }
    folder.publish_json("metrics.json", metrics)
    logger.info("Alarm risk in %s: %s", folder.path, metrics)
    return scored.select(
        PARTITION,
        OFFSET,
        SENSOR_ID,
        "alarm",
        "prior_battery_pct",
        "prior_alarm",
        "risk",
    )


def _build_examples(log: DataFrame) -> DataFrame:
    """Build point-in-time features (``inputs``) for each record that has an alarm label and an earlier record."""
    min_temp, max_temp, _ = FEATURES["prior_probe_mean"]
    valid_temps = F.filter(
        "probe_temps", lambda celsius: celsius.between(min_temp, max_temp)
    )
    probe_mean = try_divide(
        aggregate(valid_temps, lit(0.0), lambda acc, celsius: acc + celsius),
        size(valid_temps),
    )
    records = drop_null_ids(log).withColumn("probe_mean", probe_mean)
    source_columns = ("battery_pct", "alarm", "probe_mean", "serviced_on")
    prior_values = {
        f"prior_{name}": running_latest(col(name)) for name in source_columns
    }

    labelled_df = records.filter(col("alarm").isNotNull()).select(
        *LOG_ORDER, SENSOR_ID, APPENDED_AT, "alarm"
    )
    measures = {
        **prior_values,
        "last_seen_on": running_max(col(APPENDED_AT).cast("date")),
    }
    features = [
        least(
            greatest(coalesce(col(name).cast("double"), lit(default)), lit(lower)),
            lit(upper),
        )
        for name, (lower, upper, default) in FEATURES.items()
    ]
    return (
        as_of_join(
            labelled_df,
            LOG_ORDER,
            APPENDED_AT,
            records,
            measures,
            sees_same_instant=False,
        )
        .filter(col("last_seen_on").isNotNull())
        .withColumns({name: col(name)["value"] for name in prior_values})
        .withColumn("days_since_service", datediff("last_seen_on", "prior_serviced_on"))
        .select(
            *labelled_df.columns,
            "prior_battery_pct",
            "prior_alarm",
            array(*features).alias(INPUTS),
        )
    )
