"""Schemas of the telemetry data model.

Epoch seconds are read as BIGINT so values past 2038 survive parsing; the
archive and the serving tables keep the 32-bit INT columns they were
created with.
"""

from pyspark.sql import types as T

# The nine fields of one position fix, in the order the API sends them.
FIX_FIELDS = ("satlatitude", "satlongitude", "sataltitude", "azimuth", "elevation",
              "ra", "dec", "timestamp", "eclipsed")

FIX = T.StructType(
    [T.StructField(name, T.DoubleType()) for name in FIX_FIELDS[:7]]
    + [T.StructField("timestamp", T.LongType()), T.StructField("eclipsed", T.BooleanType())]
)

HEADER = T.StructType([
    T.StructField("satname", T.StringType()),
    T.StructField("satid", T.IntegerType()),
    T.StructField("transactionscount", T.IntegerType()),
])

ENVELOPE = T.StructType([
    T.StructField("info", HEADER),
    T.StructField("positions", T.ArrayType(FIX)),
])

# Record layout of the message topic (the Kafka source and sink schema).
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FLAT_FIX_COLUMNS = ("offset", "pos", "satname", "satid", "satlatitude", "satlongitude",
                    "sataltitude", "timestamp", "eclipsed")

ARCHIVE_COLUMNS = ("satname", "satid", "satlatitude", "satlongitude", "sataltitude", "timestamp",
                   "eclipsed", "speed_km_s", "datetime", "year", "month", "day", "hour")
ARCHIVE_PARTITIONS = ("year", "month", "day", "hour")

ARCHIVE = T.StructType([
    T.StructField("satname", T.StringType()),
    T.StructField("satid", T.IntegerType()),
    T.StructField("satlatitude", T.DoubleType()),
    T.StructField("satlongitude", T.DoubleType()),
    T.StructField("sataltitude", T.DoubleType()),
    T.StructField("timestamp", T.IntegerType()),
    T.StructField("eclipsed", T.BooleanType()),
    T.StructField("speed_km_s", T.DoubleType()),
    T.StructField("datetime", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])

# Serving table of the latest positions, keyed (satid, timestamp).
POSITIONS_KEY = ("satid", "timestamp")
POSITIONS = T.StructType([
    T.StructField("satid", T.IntegerType()),
    T.StructField("timestamp", T.IntegerType()),
    T.StructField("satname", T.StringType()),
    T.StructField("datetime", T.TimestampType()),
    T.StructField("satlatitude", T.DoubleType()),
    T.StructField("satlongitude", T.DoubleType()),
    T.StructField("sataltitude", T.DoubleType()),
    T.StructField("eclipsed", T.BooleanType()),
    T.StructField("speed_km_s", T.DoubleType()),
])

# Serving table of daily statistics, keyed (satid, day).
DAILY_KEY = ("satid", "day")
DAILY_STATS = T.StructType([
    T.StructField("satid", T.IntegerType()),
    T.StructField("day", T.DateType()),
    T.StructField("satname", T.StringType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("max_altitude", T.DoubleType()),
    T.StructField("min_altitude", T.DoubleType()),
    T.StructField("total_records", T.LongType()),
])

DAILY_ROLLUP_COLUMNS = ("satid", "satname", "day", "avg_speed", "max_altitude", "min_altitude",
                        "total_records")
