"""Checks of the readings against the sensor registry. Ids are compared exactly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.parsing import to_value
from plantwatch.functions.text import utc_day
from plantwatch.operators.temperature import mean_of


def unregistered_sensor_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings per day of ids that the registry lacks, with the gateways that sent them.

    ``readings`` carry their ``source_file``, whose folder names the gateway.
    """
    gateway = F.regexp_replace("source_file", r"/[^/]*\z", "")
    return (readings.join(sensors.select("sensor_id"), "sensor_id", "left_anti")
            .groupBy("sensor_id", utc_day(F.col("ts")).alias("day"))
            .agg(F.count("*").alias("n"), F.array_sort(F.collect_set(gateway)).alias("gateways")))


def silent_sensors(readings: DataFrame, sensors: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Sensors in service on all days of a range that have no reading dated in it.

    ``last_ts`` is the last reading before the range, null if there is none.
    """
    day = utc_day(F.col("ts"))
    heard = (readings.where(day <= F.lit(last_day)).groupBy("sensor_id")
             .agg(F.count_if(day >= F.lit(first_day)).alias("n"), F.max("ts").alias("last_ts")))
    in_service = (F.col("installed_on") <= F.lit(first_day)) & (F.col("retired_on").isNull() | (F.col("retired_on") > F.lit(last_day)))
    return (sensors.where(in_service).join(heard, "sensor_id", "left").where("n is null or n = 0")
            .select("sensor_id", "kind", "plant", "unit", "last_ts"))


def unit_days(readings: DataFrame, alerts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per UTC day, plant and unit: sensors heard, temperatures and alerts of both written rules.

    Sensors that the registry lacks share a group with null plant and unit.
    Everything is first summed up per sensor and day, so each sensor is one
    row when the sensors of a unit are counted, and no reading is joined.
    """
    is_temperature = F.col("kind") == "temperature"
    none = F.lit(0).cast("long")
    heard = (readings.groupBy(utc_day(F.col("ts")).alias("day"), "sensor_id")
             .agg(F.count_if(is_temperature).alias("n"), F.sum(F.when(is_temperature, to_value(F.col("payload")))).alias("total"))
             .select("day", "sensor_id", F.lit(1).alias("sensors"), "n", "total", none.alias("temperature_alerts"), none.alias("oil_alerts")))
    raised = (alerts.groupBy(utc_day(F.col("ts")).alias("day"), "sensor_id")
              .agg(F.count_if(F.col("rule") == "deviation").alias("temperature_alerts"), F.count_if(F.col("rule") == "rise").alias("oil_alerts"))
              .select("day", "sensor_id", F.lit(0).alias("sensors"), none.alias("n"), F.lit(None).cast(heard.schema["total"].dataType).alias("total"),
                      "temperature_alerts", "oil_alerts"))
    places = sensors.select("sensor_id", "plant", "unit")
    return (heard.unionByName(raised).join(places, "sensor_id", "left").groupBy("day", "plant", "unit")
            .agg(*[F.sum(c).alias(c) for c in ("sensors", "n", "total", "temperature_alerts", "oil_alerts")])
            .select("day", "plant", "unit", "sensors", "n", F.when(F.col("n") > 0, mean_of(F.col("total"), F.col("n"))).alias("mean"),
                    "temperature_alerts", "oil_alerts"))
