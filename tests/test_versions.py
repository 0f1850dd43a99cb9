"""Tables that are published together, and tables merged by key."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from touchback.sources.warehouse import Warehouse


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "league_id string, n int")


def _read(store, *tables, version=None):
    return [sorted(map(tuple, store.read(t, version).collect())) for t in tables]


def _failing(*tables):
    yield from tables
    raise RuntimeError("stopped for the test")


def test_a_failed_replacement_leaves_the_table(spark):
    warehouse = Warehouse.fresh(spark)
    warehouse.replace("kept", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.replace("kept", spark.range(3).select(F.raise_error(F.lit("stopped for the test")).alias("id")))
    assert warehouse.read("kept").count() == 3
    warehouse.replace("kept", warehouse.read("kept").where("id > 0"))
    assert warehouse.read("kept").count() == 2
