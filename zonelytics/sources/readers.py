"""Readers for activity, legend, readings and the city grid.

Each reader returns the same columns, by a fixed schema, whichever storage the
data folder holds: Parquet tables (columnar, with filter and projection
pushdown) or the raw files the data supplier delivers, as ``cell_activity.tsv``,
``sensor_legend.csv``, ``sensor_readings.csv`` and ``city_grid.geojson``. Each
may be one file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.schemas import (
    ACTIVITY_SCHEMA,
    GEOJSON_SCHEMA,
    GRID_SCHEMA,
    LEGEND_SCHEMA,
    READINGS_SCHEMA,
)

ACTIVITY = "cell_activity"
GRID = "city_grid"
LEGEND = "sensor_legend"
READINGS = "sensor_readings"
ARRIVALS = "activity_arrivals"

#: Stands for an unquoted empty field while delimited text is read, so that quoted empty text stays text.
NO_VALUE = "\u0000"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path as a pattern, which streams read whether it is one file or a folder of files."""
    return table_path(data_dir, name).removesuffix("t") + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _parquet_or_raw(spark: SparkSession, data_dir: str, name: str, schema, suffix: str, read_raw) -> DataFrame:
    raw = f"{data_dir.rstrip('/')}/{name}.{suffix}"
    if path_exists(spark, raw) and not path_exists(spark, table_path(data_dir, name)):
        return read_raw(spark, raw)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parquet_or_raw(spark, data_dir, ACTIVITY, ACTIVITY_SCHEMA, "tsv", read_activity_tsv)


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parquet_or_raw(spark, data_dir, GRID, GRID_SCHEMA, "geojson", read_grid_geojson)


def legend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parquet_or_raw(spark, data_dir, LEGEND, LEGEND_SCHEMA, "csv", read_legend_csv)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parquet_or_raw(spark, data_dir, READINGS, READINGS_SCHEMA, "csv", read_readings_csv)


def read_delimited(spark: SparkSession, path: str, schema, sep: str, text: bool = True) -> DataFrame:
    """Headerless delimited lines, each ended by a line feed, bound to ``schema`` by position.

    An unquoted empty field and one that does not fit its column become NULL; a
    quoted empty field is empty text. Quotes inside text are doubled. With
    ``text`` a quoted field may hold line breaks, and each file is then read by
    one task; feeds of numbers leave it off, so that large files are split.
    """
    return (
        spark.read.schema(schema)
        .options(sep=sep, header=False, mode="PERMISSIVE", quote='"', escape='"', nullValue=NO_VALUE, emptyValue="",
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, lineSep="\n", multiLine=text)
        .csv(path)
    )


def read_activity_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A file or folder of tab-separated activity rows."""
    return read_delimited(spark, path, ACTIVITY_SCHEMA, "\t", text=False)


def read_legend_csv(spark: SparkSession, path: str) -> DataFrame:
    """The comma-separated sensor legend, without trimming."""
    return read_delimited(spark, path, LEGEND_SCHEMA, ",")


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated readings; time and value stay text for the strict parsers."""
    return read_delimited(spark, path, READINGS_SCHEMA, ",")


def read_grid_geojson(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON FeatureCollection files to one row per feature, in the grid table layout.

    Each file is one JSON document; Spark parses the files in parallel and
    ``inline`` turns the feature array into rows, so no file passes through
    the Spark driver.
    """
    doc = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", "true").json(path)
    features = doc.select(F.inline("features"))
    return features.select(
        F.col("properties.cellId").alias("cell_id"),
        F.col("id").alias("feature_id"),
        F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").alias("coordinates"),
    ).select([F.col(f.name).cast(f.dataType) for f in GRID_SCHEMA.fields])
