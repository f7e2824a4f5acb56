"""Dataset specs: the declarative description of each station dataset.

Every operator in the library is written once and driven by a ``DatasetSpec``:
the declared schema of the raw readings, the key and time columns, the valid
ranges used by validation, the columns carried by forward fill, the text
length limits of the table contract, and the metric set of the rollups and
the hourly views.  Weather and air quality are the two specs shipped here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TIME = "timestamp"
STATION = "location_id"
KEY = (TIME, STATION)

# Longest station id the readings tables accept.
MAX_STATION_LENGTH = 50


@dataclass(frozen=True)
class Agg:
    """One rollup output column: ``fn`` in avg/min/max/first/mode applied to ``source``."""

    name: str
    fn: str
    source: str


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    raw_table: str
    rollup_table: str
    view_table: str
    schema: T.StructType
    ranges: dict  # column -> (low, high), inclusive
    fill_columns: tuple
    text_limits: dict  # column -> max characters (table contract)
    rollup_aggs: tuple  # Agg, in stored column order (before sample_count)
    view_aggs: tuple  # Agg, in stored view column order (before sample_count)
    csv_columns: tuple  # (source column, header) in file order
    csv_names: tuple  # column names of a CSV file read back
    defaults: dict = field(default_factory=dict)

    @property
    def columns(self) -> list:
        return [f.name for f in self.schema.fields]

    @property
    def rollup_schema(self) -> T.StructType:
        fields = [
            T.StructField("bucket", T.TimestampType(), False),
            T.StructField(STATION, T.StringType(), False),
            T.StructField("period_type", T.StringType(), False),
        ]
        for a in self.rollup_aggs:
            fields.append(T.StructField(a.name, _agg_type(self.schema, a), True))
        fields.append(T.StructField("sample_count", T.IntegerType(), True))
        fields.append(T.StructField("processed_at", T.TimestampType(), False))
        return T.StructType(fields)

    @property
    def rollup_columns(self) -> list:
        return [f.name for f in self.rollup_schema.fields]

    @property
    def view_schema(self) -> T.StructType:
        fields = [
            T.StructField("bucket", T.TimestampType(), False),
            T.StructField(STATION, T.StringType(), False),
        ]
        for a in self.view_aggs:
            fields.append(T.StructField(a.name, _agg_type(self.schema, a), True))
        fields.append(T.StructField("sample_count", T.LongType(), False))
        return T.StructType(fields)

    @property
    def view_columns(self) -> list:
        return [f.name for f in self.view_schema.fields]


def _agg_type(schema: T.StructType, agg: Agg) -> T.DataType:
    if agg.fn == "avg":
        return T.DoubleType()
    return schema[agg.source].dataType


WEATHER_SCHEMA = T.StructType(
    [
        T.StructField(TIME, T.TimestampType(), True),
        T.StructField(STATION, T.StringType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("humidity", T.DoubleType(), True),
        T.StructField("pressure", T.DoubleType(), True),
        T.StructField("wind_speed", T.DoubleType(), True),
    ]
)

AIR_SCHEMA = T.StructType(
    [
        T.StructField(TIME, T.TimestampType(), True),
        T.StructField(STATION, T.StringType(), True),
        T.StructField("aqi", T.IntegerType(), True),
        T.StructField("aqi_category", T.StringType(), True),
        T.StructField("dominant_pollutant", T.StringType(), True),
        T.StructField("pm25", T.DoubleType(), True),
        T.StructField("pm10", T.DoubleType(), True),
        T.StructField("o3", T.DoubleType(), True),
        T.StructField("no2", T.DoubleType(), True),
        T.StructField("so2", T.DoubleType(), True),
        T.StructField("co", T.DoubleType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

# Physical valid ranges, inclusive at both ends: temperature in °C, humidity in %,
# pressure in hPa, wind speed in m/s.
WEATHER_RANGES = {
    "temperature": (-90.0, 60.0),
    "humidity": (0.0, 100.0),
    "pressure": (870.0, 1085.0),
    "wind_speed": (0.0, 120.0),
}

# Valid ranges of the air readings, inclusive: pm25 and pm10 in µg/m³, o3, no2 and
# so2 in ppb, co in ppm, and the integer index aqi.
AIR_RANGES = {
    "pm25": (0.0, 1000.0),
    "pm10": (0.0, 1000.0),
    "o3": (0.0, 600.0),
    "no2": (0.0, 2000.0),
    "so2": (0.0, 1000.0),
    "co": (0.0, 50.0),
    "aqi": (0, 500),
}

POLLUTANTS = ("pm25", "pm10", "o3", "no2", "so2", "co")

WEATHER = DatasetSpec(
    name="weather",
    raw_table="weather_data",
    rollup_table="aggregated_weather",
    view_table="weather_data_hourly",
    schema=WEATHER_SCHEMA,
    ranges=WEATHER_RANGES,
    fill_columns=("temperature", "humidity", "pressure", "wind_speed"),
    text_limits={STATION: MAX_STATION_LENGTH},
    rollup_aggs=(
        Agg("avg_temperature", "avg", "temperature"),
        Agg("min_temperature", "min", "temperature"),
        Agg("max_temperature", "max", "temperature"),
        Agg("avg_humidity", "avg", "humidity"),
        Agg("min_humidity", "min", "humidity"),
        Agg("max_humidity", "max", "humidity"),
        Agg("avg_pressure", "avg", "pressure"),
        Agg("avg_wind_speed", "avg", "wind_speed"),
        Agg("max_wind_speed", "max", "wind_speed"),
    ),
    view_aggs=(
        Agg("avg_temperature", "avg", "temperature"),
        Agg("avg_humidity", "avg", "humidity"),
        Agg("avg_pressure", "avg", "pressure"),
        Agg("avg_wind_speed", "avg", "wind_speed"),
    ),
    # Header of the weather history CSV export, in file order.
    csv_columns=(
        (TIME, "Timestamp"),
        (STATION, "Location"),
        ("temperature", "Temperature (C)"),
        ("humidity", "Humidity (%)"),
        ("pressure", "Pressure (hPa)"),
        ("wind_speed", "Wind Speed (m/s)"),
    ),
    csv_names=("timestamp", "location", "temperature_c", "humidity_pct", "pressure_hpa", "wind_speed_ms"),
)

AIR = DatasetSpec(
    name="air",
    raw_table="air_quality_data",
    rollup_table="aggregated_air_quality",
    view_table="air_quality_data_hourly",
    schema=AIR_SCHEMA,
    ranges=AIR_RANGES,
    fill_columns=("pm25", "pm10", "o3", "no2", "so2", "co", "aqi"),
    # Text limits of the air readings table contract, in characters.
    text_limits={STATION: MAX_STATION_LENGTH, "aqi_category": 40, "dominant_pollutant": 10, "source": 30},
    rollup_aggs=(
        Agg("avg_aqi", "avg", "aqi"),
        Agg("min_aqi", "min", "aqi"),
        Agg("max_aqi", "max", "aqi"),
        Agg("avg_pm25", "avg", "pm25"),
        Agg("max_pm25", "max", "pm25"),
        Agg("avg_pm10", "avg", "pm10"),
        Agg("max_pm10", "max", "pm10"),
        Agg("avg_o3", "avg", "o3"),
        Agg("avg_no2", "avg", "no2"),
        Agg("avg_so2", "avg", "so2"),
        Agg("avg_co", "avg", "co"),
        Agg("dominant_pollutant", "first", "dominant_pollutant"),
    ),
    view_aggs=(
        Agg("avg_aqi", "avg", "aqi"),
        Agg("max_aqi", "max", "aqi"),
        Agg("avg_pm25", "avg", "pm25"),
        Agg("avg_pm10", "avg", "pm10"),
        Agg("avg_o3", "avg", "o3"),
        Agg("avg_no2", "avg", "no2"),
        Agg("avg_so2", "avg", "so2"),
        Agg("avg_co", "avg", "co"),
    ),
    # Header of the air history CSV export, in file order; dominant pollutant
    # and source are not exported.
    csv_columns=(
        (TIME, "Timestamp"),
        (STATION, "Location"),
        ("aqi", "AQI"),
        ("aqi_category", "Category"),
        ("pm25", "PM2.5"),
        ("pm10", "PM10"),
        ("o3", "O3"),
        ("no2", "NO2"),
        ("so2", "SO2"),
        ("co", "CO"),
    ),
    csv_names=("timestamp", "location", "aqi", "category", "pm25", "pm10", "o3", "no2", "so2", "co"),
    defaults={"source": "openaq"},
)

SPECS = {"weather": WEATHER, "air": AIR}
