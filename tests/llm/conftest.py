"""Spark settings that make small inputs use the same join strategies as large ones, with low parallelism."""

import pytest

from tests.support import spark_settings


@pytest.fixture
def session(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with spark_settings(spark, settings):
        yield spark
