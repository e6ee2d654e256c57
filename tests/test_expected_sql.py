"""Every job that has expected-result SQL returns exactly the rows DuckDB computes."""

import os

import pytest

import oracle
from logloom.plans.catalog import JOBS
from logloom.plans.expected_sql import QUERIES

DATASETS = ["sf0.001", "odd"]


def _dir(data_root, name):
    direct = os.path.join(data_root, name)
    if os.path.isdir(direct):
        return direct
    return os.path.join(os.path.dirname(data_root.rstrip("/")), name)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, data_root, name, dataset):
    data_dir = _dir(data_root, dataset)
    con = oracle.duck(data_dir)
    only_spark, only_sql = oracle.compare(JOBS[name](spark, data_dir), con, QUERIES[name])
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
