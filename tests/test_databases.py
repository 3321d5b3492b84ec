"""Options that the database readers and writers pass to Spark; no database runs."""

from unittest.mock import MagicMock

from hourwise.sources import tables


def test_reading_and_appending(spark):
    session, properties = MagicMock(), {"user": "u"}
    jdbc = session.read.option.return_value.jdbc
    jdbc.return_value = spark.createDataFrame([], tables.ORDER_SCHEMA)
    orders = tables.read_orders_jdbc(session, "jdbc:x", "orders", properties, "2025-01-06", "2026-06-15", 16)
    session.read.option.assert_called_once_with("preferTimestampNTZ", "true")
    assert jdbc.call_args.kwargs["column"] == "ready_ts" and jdbc.call_args.kwargs["numPartitions"] == 16
    assert orders.schema == tables.ORDER_SCHEMA

    session.read.jdbc.return_value = spark.createDataFrame([], tables.BRANCH_CITY_SCHEMA)
    assert tables.read_branch_cities_jdbc(session, "jdbc:x", "cities", properties).schema == tables.BRANCH_CITY_SCHEMA

    forecast = MagicMock(schema=tables.FORECAST_SCHEMA)
    tables.append_forecast_jdbc(forecast, "jdbc:x", "forecast", properties)
    writer = forecast.select.return_value.write.mode
    writer.assert_called_once_with("append")
    writer.return_value.jdbc.assert_called_once_with("jdbc:x", "forecast", properties=properties)
