"""The two learned jobs must beat the constant baseline on the rows held out after the cut."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from tidewater.plans import carbon


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_intensity_model_beats_training_mean(spark, data_root, sf):
    directory = f"{data_root}/{sf}"
    history = carbon.carbon_intensity_history(spark, directory).where(F.col("intensity_forecast").isNotNull())
    cut = F.lit(carbon.MODEL_CUT).cast("timestamp")
    train_mean = history.where(F.col("start_period") < cut).agg(F.avg("intensity_forecast")).first()[0]
    truth = {(r.region_id, r.start_period): r.intensity_forecast
             for r in history.where(F.col("start_period") >= cut).collect()}
    predicted = {(r.region_id, r.start_period): r.predicted
                 for r in carbon.carbon_intensity_forecast_model(spark, directory).collect()}
    assert truth and set(predicted) == set(truth)
    model_mae = statistics.fmean(abs(predicted[k] - v) for k, v in truth.items())
    base_mae = statistics.fmean(abs(train_mean - v) for v in truth.values())
    assert model_mae < base_mae
