"""Every job runs on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import inspect
import os

import pytest

from claimlake import queries as q

JOBS = sorted(name for name, fn in vars(q).items()
              if inspect.isfunction(fn) and fn.__module__ == q.__name__
              and not name.startswith("_")
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"])


def test_job_list_is_complete():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, data_root, name):
    df = getattr(q, name)(spark, os.path.join(data_root, "odd"))
    df.write.format("noop").mode("overwrite").save()
    assert df.columns
