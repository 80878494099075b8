import pytest
from caremart.__main__ import parse_arguments
from caremart.plans.warehouse import Warehouse
from caremart.sources.tables import  read_raw


def rows(df):
    return sorted(map(str, df.collect()))


def test_jobs_on_deliveries_refuse_a_warehouse():
    with pytest.raises(SystemExit):
        parse_arguments(["query", "transform_patients", "--warehouse", "somewhere"])
    assert parse_arguments(["query", "transform_patients", "--data", "somewhere"]).job == "transform_patients"
