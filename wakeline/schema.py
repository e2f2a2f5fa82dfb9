"""Fixed schemas of the position archive and the port list."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 columns of a position report, in file order, with their types.
PING_FIELDS: list[tuple[str, T.DataType]] = [
    ("MMSI", T.StringType()),
    ("BaseDateTime", T.TimestampNTZType()),
    ("LAT", T.FloatType()),
    ("LON", T.FloatType()),
    ("SOG", T.FloatType()),
    ("COG", T.FloatType()),
    ("Heading", T.FloatType()),
    ("VesselName", T.StringType()),
    ("IMO", T.StringType()),
    ("CallSign", T.StringType()),
    ("VesselType", T.IntegerType()),
    ("Status", T.IntegerType()),
    ("Length", T.FloatType()),
    ("Width", T.FloatType()),
    ("Draft", T.FloatType()),
    ("Cargo", T.StringType()),
    ("TransceiverClass", T.StringType()),
]

PING_COLUMNS: list[str] = [name for name, _ in PING_FIELDS]

PING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PING_FIELDS])

# Port list columns, bound by position when the file's header differs.
PORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("RANK", T.IntegerType()),
    ("NAME", T.StringType()),
    ("STATE", T.StringType()),
    ("TONNAGE", T.StringType()),
    ("LAT", T.FloatType()),
    ("LON", T.FloatType()),
]

PORT_COLUMNS: list[str] = [name for name, _ in PORT_FIELDS]

PORT_CSV_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PORT_FIELDS])

# A point or a track vertex: longitude first, as in GeoJSON.
POINT_TYPE = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

TRACK_TYPE = T.ArrayType(POINT_TYPE, containsNull=False)
