"""Tables stored as one file or as a folder of part files give the same rows."""

import os

import pytest

from hourwise.plans import queries
from hourwise.plans.inputs import CITIES_TABLE, FEED_TABLE, ORDERS_TABLE, table_path
from hourwise.session import fresh_path
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def in_parts(spark, sf0001):
    folder = fresh_path(spark, "tables")
    for name in (ORDERS_TABLE, CITIES_TABLE, FEED_TABLE):
        spark.read.parquet(table_path(sf0001, name)).repartition(3).write.parquet(table_path(folder, name))
    assert os.path.isdir(table_path(folder, ORDERS_TABLE))
    return folder


@pytest.mark.parametrize("name", [ "feed_upsert_stream"])
def test_streams_read_every_file_of_a_table(spark, sf0001, in_parts, name):
    job = getattr(queries, name)
    assert rows_of_spark(job(spark, in_parts)) == rows_of_spark(job(spark, sf0001))
