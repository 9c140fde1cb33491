"""Tests for parameters, output files, and hospital stay analyses that have no SQL definition."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from staymix.functions.stays import died
from staymix.plans.hospitals.mortality import (
    facility_mortality_ranking,
    hospital_drg_mortality,
)
from staymix.plans.hospitals.prediction import mortality_risk_model, stay_length_model
from staymix.plans.hospitals.risk_adjustment import facility_mortality_shrinkage
from staymix.plans.hospitals.stay_length import facility_stay_effects
from staymix.sources.versions import Versions
from tests.support import get_sample_dir


def read_latest_report(spark, output_dir):
    return spark.read.json(
        f"{Versions(spark, str(output_dir)).latest()}/report"
    ).first()


def test_mortality_model_is_no_worse_than_risk_class_baseline(spark, tmp_path):
    predictions = mortality_risk_model(
        spark, get_sample_dir("sf0.01"), str(tmp_path)
    ).collect()
    log_loss = np.mean(
        [
            -math.log(row.predicted_risk if row.died else 1 - row.predicted_risk)
            for row in predictions
        ]
    )
    report = read_latest_report(spark, tmp_path)
    assert log_loss == pytest.approx(report.log_loss)
    assert log_loss <= 1.02 * report.baseline_log_loss and report.iterations > 2


def test_stay_length_model_outperforms_median_baseline(spark, tmp_path):
    predictions_df = stay_length_model(spark, get_sample_dir("sf0.01"), str(tmp_path))
    mae = predictions_df.agg(avg(F.abs(col("days") - col("predicted_days")))).first()[0]
    report = read_latest_report(spark, tmp_path)
    assert mae == pytest.approx(report.mean_absolute_error)
    assert mae <= 0.9 * report.baseline_mean_absolute_error
