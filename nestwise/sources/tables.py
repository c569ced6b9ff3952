"""Explicit schemas, readers and publishers for the relocation tables.

Raw tables are always read with an explicit schema so that no inference pass
runs over the data and a drifting file fails loudly instead of silently
changing types.  Published tables are written as versioned folders; readers
resolve the newest complete version, so a reader never sees a half-written
table and a writer never overwrites the folder it is reading.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NUMERIC_TEXT_COLUMNS = [
    "size_sqft", "avg_meal_price", "accident_count", "crime_count", "police_station_count",
    "congestion_index", "distance_km", "actual_rent", "actual_safety_score",
]

SCHEMAS: dict[str, T.StructType] = {
    "listings": _schema(
        ("row_id", L), ("listed_at", TS), ("ingested_at", TS),
        ("city", S), ("area", S), ("work_location", S),
        ("house_type", S), ("furnishing", S), ("traffic_level", S),
        *[(c, S) for c in NUMERIC_TEXT_COLUMNS],
        ("description", S),
        ("predicted_rent", D), ("monthly_food_cost", D), ("commute_cost", D), ("safety_score", D),
        ("predicted_tcol", D), ("suitability_class", S), ("area_cluster", I), ("outlier_flag", I),
    ),
    "outlets": _schema(
        ("outlet_id", L), ("city", S), ("area", S), ("restaurant_name", S), ("food_type", S),
        ("cuisine", S), ("avg_meal_price", S), ("rating", D),
    ),
    "travel_times": _schema(
        ("origin", S), ("destination", S), ("car_time", I), ("source", S), ("recorded_at", TS),
    ),
    "rank_requests": _schema(
        ("request_id", L), ("requested_at", TS), ("city", S), ("work_location", S), ("house_type", S),
        ("user_type", S), ("custom_place", S), ("budget_priority", S), ("safety_priority", S),
        ("commute_priority", S), ("food_priority", S), ("monthly_budget", I), ("eating_frequency", I),
        ("map_lat", D), ("map_lon", D), ("search_query", S), ("lang", S),
    ),
    "compare_requests": _schema(
        ("request_id", L), ("requested_at", TS), ("city", S), ("current_area", S),
        ("target_areas", T.ArrayType(S)), ("monthly_budget", I), ("search_query", S), ("lang", S),
    ),
    "food_requests": _schema(
        ("request_id", L), ("requested_at", TS), ("city", S), ("area", S), ("food_type", S),
        ("cuisine", S), ("max_price", I), ("min_rating", D), ("search_query", S), ("lang", S),
    ),
    "searches": _schema(
        ("search_id", L), ("searched_at", TS), ("received_at", TS), ("lang", S), ("search_query", S),
    ),
    "area_coords": _schema(("seq", I), ("city", S), ("area", S), ("lat", D), ("lon", D)),
    "personas": _schema(("seq", I), ("city", S), ("user_type", S), ("work_location", S)),
    "landmarks": _schema(("seq", I), ("city", S), ("keyword", S), ("work_location", S)),
    "vocabulary": _schema(("seq", I), ("slot", S), ("keyword", S), ("value", S)),
    "translations": _schema(("lang", S), ("value", S), ("display", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``base_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Read a table in a splittable format (Parquet, CSV with header, JSON) with a fixed schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(path)


def scan_travel_log(spark: SparkSession, path: str | None, fmt: str = "parquet") -> DataFrame:
    """Read a travel-time log; an absent log gives an empty table with the same columns."""
    schema = SCHEMAS["travel_times"]
    if path is None:
        return spark.createDataFrame([], schema)
    try:
        return scan_table(spark, path, schema, fmt)
    except Exception as exc:  # a missing path is an empty log, anything else is an error
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def table_states(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> tuple:
    """For each table whether it is a single file, its size, number of files and time of change; None if it is absent.

    The file system answers this without listing files one by one, so it is cheap enough to ask often.
    """
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            size, status = files.getContentSummary(path), files.getFileStatus(path)
            found.append((status.isFile(), size.getLength(), size.getFileCount(), status.getModificationTime()))
        else:
            found.append(None)
    return tuple(found)


def publish_folder(spark: SparkSession, root: str, name: str, write: Callable[[str], None], fmt: str) -> str:
    """Let ``write(folder)`` fill a new version of ``name`` under ``root``, then make it current."""
    version = _new_version()
    path = f"{root.rstrip('/')}/{name}/{version}"
    write(path)
    record = spark.createDataFrame([(version, path, fmt)], "version string, path string, format string")
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{name}/_versions")
    return path


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of table ``name`` under ``root`` and make it current.

    The data goes to ``root/name/<version>``; only after that write has
    committed is a one-row version record appended under ``root/name/_versions``.
    Readers take the newest recorded version, so a replacement is atomic for
    them, and the folder being read is never overwritten.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return publish_folder(df.sparkSession, root, name, writer.save, fmt)


def current_version(spark: SparkSession, root: str, name: str) -> tuple[str, str] | None:
    """(path, format) of the newest published version of ``name``, or None."""
    try:
        rec = spark.read.schema("version string, path string, format string").json(
            f"{root.rstrip('/')}/{name}/_versions")
    except Exception:
        return None
    row = rec.orderBy(F.col("version").desc()).limit(1).collect()
    return (row[0]["path"], row[0]["format"]) if row else None


def read_published(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the newest published version of table ``name``."""
    found = current_version(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    path, fmt = found
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
