"""Every ready-made job runs end to end on the smallest input folder."""

import inspect

import pytest

from tests.conftest import data_dir
from tripyard import jobs


def _job_names():
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


JOBS = _job_names()


def test_every_job_says_what_it_does():
    assert {"clean_trip_facts", "daily_trends", "publish_warehouse"} <= set(JOBS)
    assert all(getattr(jobs, name).__doc__ for name in JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert df.columns
    assert df.count() >= 0
