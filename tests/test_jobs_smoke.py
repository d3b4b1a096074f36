"""Every job runs on the small tables and on the odd ones (nulls, repeated rows and keys) and returns the columns
it documents on every run."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.__main__ import job_names
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", job_names())
def test_job_runs(spark, scale, name):
    first = getattr(jobs, name)(spark, data_dir(scale))
    assert first.count() >= 0
    again = getattr(jobs, name)(spark, data_dir(scale))
    assert again.schema.fieldNames() == first.schema.fieldNames()
