"""Every job that has a ``<NAME>_SQL`` statement must return exactly its rows.

Runs at scale 0.01 and on the small copy of the tables with nulls, repeated rows
and repeated keys.
"""

import importlib
import os
import pkgutil

import pytest

import tillroll.jobs
from tests.compare import assert_same
from tests.conftest import data_root


def _pairs():
    for info in pkgutil.iter_modules(tillroll.jobs.__path__):
        module = importlib.import_module(f"tillroll.jobs.{info.name}")
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if job is not None:
                    yield pytest.param(job, value, id=job.__name__)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), data_dir, sql)
