"""The command-line runner."""

import pytest

from tessera.__main__ import main, parse_params, resolve
from tessera.plans import incidents


def test_resolves_jobs_by_dotted_name():
    assert resolve("plans.incidents.top_districts") is incidents.top_districts
    with pytest.raises(SystemExit):
        resolve("session.build_session")
    with pytest.raises(SystemExit):
        resolve("plans.incidents.no_such_job")


def test_parameters_are_typed_when_they_look_like_literals():
    assert parse_params(["k=3", "year='15'", "category=BURGLARY", "x=2.5"]) == {
        "k": 3, "year": "15", "category": "BURGLARY", "x": 2.5}


def test_writes_a_result_folder(spark, sf001, scratch):
    out = f"{scratch}/top"
    main(["plans.incidents.top_districts", sf001, "--param", "k=3", "--out", out])
    assert spark.read.parquet(out).count() == 3
    with pytest.raises(Exception):
        main(["plans.incidents.top_districts", sf001, "--out", out])


def test_lists_every_job_module_function():
    from tessera.__main__ import list_jobs
    names = [n for n, _ in list_jobs()]
    assert "plans.incidents.top_districts" in names
    assert "models.recommender.als_evaluation" in names
    assert all(n.split(".")[0] in ("plans", "models") for n in names)
