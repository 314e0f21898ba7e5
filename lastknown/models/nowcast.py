"""Nowcast a station's current temperature, improving on its forward-filled latest value.

Temperature follows a daily cycle whose amplitude and phase vary by station. At every record, the cycle is fitted by
least squares from running sums over the station's earlier records. A single regression across all stations then
learns the weight of the cycle and the persistence of the last reading's residual.
"""

import logging
import math
from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, cos, exp, lit, sin, struct, when

from lastknown.functions.clock import EPOCH, SECOND, elapsed, moment
from lastknown.functions.columns import (
    APPENDED_AT,
    LOG_ORDER,
    OFFSET,
    PARTITION,
    SENSOR_ID,
    SENT_AT,
)
from lastknown.models.linear import INPUTS, linear_score, build_training_set
from lastknown.operators.as_of import as_of_join, running_latest
from lastknown.operators.projection import drop_null_ids
from lastknown.operators.timeline import total
from lastknown.session import checkpoint_dataframe
from lastknown.sources.folders import Folder

logger = logging.getLogger(__name__)

VALID_CELSIUS_RANGE = (-60, 60)

# A sender clock that lags the append time by more than this is assumed to have been reset.
MAX_DELAY = timedelta(days=60)

# Ridge penalty that shrinks the daily cycle towards zero for stations with few readings.
CYCLE_SHRINKAGE = 0.3

# Time constant for the exponential decay of a residual from the daily cycle.
DECAY_DAYS = 0.5

# The prior gives full weight to the cycle and the decayed residual. Each weight adds one pseudo-observation.
PRIOR_WEIGHTS = (1.0, 0.0, 1.0)


def nowcast_temperatures(log: DataFrame, test_from: date, folder: Folder) -> DataFrame:
    """Train on records appended before ``test_from`` and predict each remaining record from its history.

    Saves the model and the mean absolute errors of ``estimate`` and the ``carried`` baseline to ``folder``.
    """
    examples = checkpoint_dataframe(_build_examples(log))
    is_test = col(APPENDED_AT) >= moment(test_from)
    num_features = len(PRIOR_WEIGHTS)
    prior = [
        ([float(i == j) for j in range(num_features)], weight)
        for i, weight in enumerate(PRIOR_WEIGHTS)
    ]
    train_df = build_training_set(
        examples.filter(~is_test), col("temperature") - col("usual"), prior
    )
    model = LinearRegression(fitIntercept=False, regParam=1e-6, solver="normal").fit(
        train_df
    )
    model.save((folder / "model").path)

    estimates = examples.filter(is_test).select(
        PARTITION,
        OFFSET,
        SENSOR_ID,
        "temperature",
        "carried",
        (col("usual") + linear_score(model)).alias("estimate"),
    )
    errors = [
        avg(F.abs(col(name) - col("temperature"))).alias(f"{name}_mae")
        for name in ("estimate", "carried")
    ]
    metrics = estimates.agg(*errors).first().asDict()
    folder.publish_json("metrics.json", metrics)
    logger.info("Temperature nowcast in %s: %s", folder.path, metrics)
    return estimates


def _phase(day: Column) -> tuple[Column, Column]:
    return cos(day * math.tau), sin(day * math.tau)


def _build_examples(log: DataFrame) -> DataFrame:
    """Return each valid record that has history, with the station's mean (``usual``) and features (``inputs``)."""
    appended_at = col(APPENDED_AT)
    is_clock_valid = col(SENT_AT).between(appended_at - lit(MAX_DELAY), appended_at)
    measured_at = when(is_clock_valid, col(SENT_AT)).otherwise(appended_at)
    day = (
        elapsed(moment(EPOCH), measured_at, SECOND) / timedelta(days=1).total_seconds()
    )
    records = (
        drop_null_ids(log)
        .filter(col("temperature").between(*VALID_CELSIUS_RANGE))
        .select(*LOG_ORDER, SENSOR_ID, APPENDED_AT, "temperature", day.alias("day"))
    )

    phase = _phase(col("day"))
    terms = {"t": col("temperature"), "c": phase[0], "s": phase[1]}
    terms |= {
        pair: terms[pair[0]] * terms[pair[1]] for pair in ("tc", "ts", "cc", "cs", "ss")
    }
    sums = {f"sum_{name}": total(term) for name, term in terms.items()}
    aggs = {
        "last": running_latest(struct("temperature", "day")),
        "n": total(lit(1)),
        **sums,
    }
    history = as_of_join(
        records, LOG_ORDER, APPENDED_AT, records, aggs, sees_same_instant=False
    ).filter(col("n") > 0)

    def mean(term: str) -> Column:
        return col(f"sum_{term}") / col("n")

    def regularized_scatter(pair: str) -> Column:
        shrinkage = CYCLE_SHRINKAGE if pair[0] == pair[1] else 0.0
        return col(f"sum_{pair}") - col(f"sum_{pair[0]}") * mean(pair[1]) + shrinkage

    def daily_cycle(cosine: Column, sine: Column) -> Column:
        return col("cosine_weight") * (cosine - mean("c")) + col("sine_weight") * (
            sine - mean("s")
        )

    tc, ts, cc, cs, ss = map(regularized_scatter, ("tc", "ts", "cc", "cs", "ss"))
    determinant = cc * ss - cs * cs
    weights = {
        "cosine_weight": (tc * ss - ts * cs) / determinant,
        "sine_weight": (ts * cc - tc * cs) / determinant,
    }
    last_reading = col("last.value")
    residual = (
        last_reading["temperature"]
        - mean("t")
        - daily_cycle(*_phase(last_reading["day"]))
    )
    decay = exp(-F.abs(col("day") - last_reading["day"]) / DECAY_DAYS)
    return history.withColumns(weights).select(
        *records.columns,
        last_reading["temperature"].alias("carried"),
        mean("t").alias("usual"),
        array(daily_cycle(*phase), residual, residual * decay).alias(INPUTS),
    )
