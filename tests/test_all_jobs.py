"""Every job that needs only (spark, base_dir) runs to completion on the odd
tables (nulls, repeated rows, repeated keys)."""

import importlib
import inspect

import pytest

from tessera.__main__ import list_jobs


def _runnable():
    names = []
    for name, _ in list_jobs():
        module, _, function = name.rpartition(".")
        fn = getattr(importlib.import_module(f"tessera.{module}"), function)
        extra = list(inspect.signature(fn).parameters.values())[2:]
        if all(p.default is not inspect.Parameter.empty for p in extra):
            names.append(name)
    return names


@pytest.mark.parametrize("name", _runnable())
def test_job_runs_on_odd_tables(spark, odd, name):
    module, _, function = name.rpartition(".")
    job = getattr(importlib.import_module(f"tessera.{module}"), function)
    job(spark, odd).write.format("noop").mode("overwrite").save()
