"""Schemas of the observation history and of the four stored job results."""

from __future__ import annotations

from pyspark.sql import types as T

POSITION_TYPE = T.StructType(
    [T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())]
)

# One station as seen by one poll; every field is nullable.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("number", T.IntegerType()),
        T.StructField("contract_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("banking", T.BooleanType()),
        T.StructField("bonus", T.BooleanType()),
        T.StructField("bike_stands", T.IntegerType()),
        T.StructField("available_bike_stands", T.IntegerType()),
        T.StructField("available_bikes", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_update", T.LongType()),
        T.StructField("position", POSITION_TYPE),
        T.StructField("collected_at", T.LongType()),
    ]
)

OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]

# The reading itself: everything a poll reports except the poll time.
READING_COLUMNS = [c for c in OBSERVATION_COLUMNS if c != "collected_at"]

# A poll response element carries no poll time; it is stamped from the response.
SNAPSHOT_ELEMENT_SCHEMA = T.StructType(
    [f for f in OBSERVATION_SCHEMA.fields if f.name != "collected_at"]
)

# Columns a topic record has, whatever broker or landed file it comes from.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LOAD_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("avg_load_factor", T.DoubleType()),
        T.StructField("std_load", T.DoubleType()),
        T.StructField("samples_ratio", T.StringType()),
    ]
)

ANOMALIES_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("fiabilite", T.StringType()),
        T.StructField("nb_anomalies", T.LongType()),
        T.StructField("derniere_panne", T.StringType()),
    ]
)

HOURLY_ZONE_SCHEMA = T.StructType(
    [
        T.StructField("heure", T.StringType()),
        T.StructField("quartier", T.StringType()),
        T.StructField("p95_load", T.DoubleType()),
        T.StructField("nb_stations", T.LongType()),
        T.StructField("capacite_totale", T.LongType()),
    ]
)

HEATMAP_SCHEMA = T.StructType(
    [
        T.StructField("quartier", T.StringType()),
        T.StructField("stations_nb", T.LongType()),
        T.StructField("capacite_totale", T.LongType()),
        T.StructField("ca_potentiel", T.StringType()),
        T.StructField("priorite", T.IntegerType()),
    ]
)

# Stored job results by table name, as exposed to SQL.
RESULT_SCHEMAS = {
    "load_metrics": LOAD_METRICS_SCHEMA,
    "anomalies": ANOMALIES_SCHEMA,
    "horaire_quartier": HOURLY_ZONE_SCHEMA,
    "heatmap": HEATMAP_SCHEMA,
}
