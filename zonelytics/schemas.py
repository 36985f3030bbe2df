"""Fixed column schemas of the four raw inputs.

The feeds arrive without headers, so text readers bind columns by position
to these schemas instead of inferring types.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ACTIVITY_CHANNELS = (
    "sms_in_activity",
    "sms_out_activity",
    "call_in_activity",
    "call_out_activity",
    "inet_traffic_activity",
)

ACTIVITY_SCHEMA = StructType(
    [
        StructField("square_id", IntegerType()),
        StructField("time_interval", LongType()),
        StructField("country_code", IntegerType()),
    ]
    + [StructField(c, FloatType()) for c in ACTIVITY_CHANNELS]
)

# The collector's log of the activity feed: when each row was delivered.
ARRIVALS_SCHEMA = StructType(
    [
        StructField("arrival_id", LongType()),
        StructField("arrived_at", LongType()),
        StructField("square_id", IntegerType()),
        StructField("time_interval", LongType()),
        StructField("country_code", IntegerType()),
    ]
)

LEGEND_SCHEMA = StructType(
    [
        StructField("sensor_id", LongType()),
        StructField("sensor_street_name", StringType()),
        StructField("sensor_lat", FloatType()),
        StructField("sensor_long", FloatType()),
        StructField("sensor_type", StringType()),
        StructField("uom", StringType()),
        StructField("time_instant_format", StringType()),
    ]
)

READINGS_SCHEMA = StructType(
    [
        StructField("sensor_id", LongType()),
        StructField("time_instant", StringType()),
        StructField("measurement", StringType()),
    ]
)

RINGS_TYPE = ArrayType(ArrayType(ArrayType(DoubleType())))

GRID_SCHEMA = StructType(
    [
        StructField("cell_id", LongType()),
        StructField("feature_id", LongType()),
        StructField("geometry_type", StringType()),
        StructField("coordinates", RINGS_TYPE),
    ]
)

# Shape of a GeoJSON FeatureCollection holding the grid; other keys are ignored.
GEOJSON_SCHEMA = StructType(
    [
        StructField(
            "features",
            ArrayType(
                StructType(
                    [
                        StructField("id", LongType()),
                        StructField(
                            "geometry",
                            StructType(
                                [
                                    StructField("type", StringType()),
                                    StructField("coordinates", RINGS_TYPE),
                                ]
                            ),
                        ),
                        StructField(
                            "properties",
                            StructType([StructField("cellId", LongType())]),
                        ),
                    ]
                )
            ),
        )
    ]
)
