"""New orders and shifts are appended once, and refused rows go to quarantine."""

import os

import pytest

from courierflow.plans import lifecycle_jobs
from tests.conftest import sf_dir


def test_shift_job_writes_both_tables(spark, scratch):
    shifts = lifecycle_jobs.ingest_shift_requests(spark, sf_dir("sf0.01"), os.path.join(scratch, "shifts"))
    refused = spark.read.parquet(os.path.join(scratch, "shifts", "quarantine"))
    assert shifts.count() > 0 and refused.count() > 0 and refused.filter("reason IS NULL").count() == 0
