"""Declared record schemas of the stream jobs."""

from pyspark.sql import types as T

# A car record; numbers are nullable and the model year stays text.
CAR_FIELDS = [
    T.StructField("Name", T.StringType()),
    T.StructField("Miles_per_Gallon", T.DoubleType()),
    T.StructField("Cylinders", T.LongType()),
    T.StructField("Displacement", T.DoubleType()),
    T.StructField("Horsepower", T.LongType()),
    T.StructField("Weight_in_lbs", T.LongType()),
    T.StructField("Acceleration", T.DoubleType()),
    T.StructField("Year", T.StringType()),
    T.StructField("Origin", T.StringType()),
]
CAR_SCHEMA = T.StructType(CAR_FIELDS)
CAR_COLUMNS = [f.name for f in CAR_FIELDS]

# A band record.
BAND_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("hometown", T.StringType()),
        T.StructField("year", T.LongType()),
    ]
)

# A purchase record as sent in JSON.
PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("item", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

# The record layout of a message-broker topic (Kafka's source schema).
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
