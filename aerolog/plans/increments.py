"""Rollups that follow newly landed readings without cleaning the history again.

A state folder keeps what later landings need: ``readings`` (the first reading
of each key, range-checked, by landing and day) and ``last`` (each station's
last valid values of each day).  A landing touches some station-days.  Their
readings are read again, and so are those of later days whose first values the
fill now takes from another reading; the stored last values tell which.  All
other days stay unread.

Every landing writes partitions of its own and reads only those of earlier
ones, so a run that stopped can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.operators.cleaning import CHUNK, validate
from aerolog.operators.keys import day_of, drop_order, hour_of, keyed_readings
from aerolog.operators.rollups import hourly_partials, rollup_columns_read, rollups_from_partials
from aerolog.plans.common import raw
from aerolog.session import new_work_path, use_utc
from aerolog.sources.readers import read_table, table_path, with_arrival_order
from aerolog.sources.writers import path_exists, prune_to, rebalanced, stage, touched_partitions, with_day
from aerolog.specs import KEY, STATION, TIME, WEATHER, DatasetSpec

DAY = "day"
#: Partition column: microseconds of the landing; the history is landing 0.
LANDING = "landing"
LANDED_AT = "landed_at"
STATION_DAY = (STATION, DAY)


def _write(rows: DataFrame, path: str, landing: int, *partition_by: str) -> None:
    """Replace the partitions that ``landing`` wrote in an earlier, stopped run."""
    keyed = rebalanced(rows.withColumn(LANDING, F.lit(landing)), [LANDING, *partition_by])
    keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LANDING, *partition_by).parquet(path)


def _before(spark: SparkSession, path: str, schema: T.StructType, landing: int) -> DataFrame:
    return read_table(spark, path, schema.add(LANDING, "long").add(DAY, "date")).where(F.col(LANDING) < landing)


def _fields(spec: DatasetSpec, names) -> T.StructType:
    return T.StructType([spec.schema[n] for n in names])


def last_values(readings: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The last valid value of each filled column per station and day; null where the day has none."""
    newest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(TIME))).alias(c) for c in spec.fill_columns]
    return readings.groupBy(*STATION_DAY).agg(*newest)


def start_values(last: DataFrame, spec: DatasetSpec, name: str) -> DataFrame:
    """What the fill carries into each station-day, as the struct ``name``, from one row per station-day."""
    earlier = Window.partitionBy(STATION).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    return last.select(*STATION_DAY, F.struct(*[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in spec.fill_columns]).alias(name))


def _first_readings(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The first reading of each valid key, range-checked, with its day."""
    columns = rollup_columns_read(spec)
    return with_day(validate(drop_order(keyed_readings(rows)), spec, columns).select(*columns), TIME)


def remember(spark: SparkSession, spec: DatasetSpec, rows: DataFrame, state: str) -> None:
    """Start the state folder from the history: readings with their order columns."""
    _write(_first_readings(rows, spec), f"{state}/readings", 0, DAY)
    kept = read_table(spark, f"{state}/readings", _fields(spec, rollup_columns_read(spec)).add(LANDING, "long").add(DAY, "date"))
    _write(last_values(kept, spec), f"{state}/last", 0)


def _filled(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Readings filled as of now, with ``altered``: new, or filled otherwise than before the landing."""
    inside = Window.partitionBy(*STATION_DAY).orderBy(TIME).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def fill(value: Column, column: str, start: str) -> Column:
        return F.coalesce(F.last(value, ignorenulls=True).over(inside), F.col(start)[column])

    now = {c: fill(F.col(c), c, "start") for c in spec.fill_columns}
    then = {f"_{c}": fill(F.when(~F.col("landed"), F.col(c)), c, "start_before") for c in spec.fill_columns}
    both = rows.select(*[c for c in rows.columns if c not in now], *[v.alias(c) for c, v in (now | then).items()])
    altered = F.col("landed")
    for c in spec.fill_columns:
        altered = altered | ~F.col(c).eqNullSafe(F.col(f"_{c}"))
    return both.withColumn("altered", altered).withColumn(CHUNK, hour_of(TIME))


def rollup_landing(spark: SparkSession, spec: DatasetSpec, landed: DataFrame, state: str, landing: int) -> DataFrame:
    """Take one landing into the state; returns the hourly and daily rollups that it added or changed.

    ``landed`` holds readings with their order columns.  Keys known from
    earlier landings are ignored.  ``change`` is ``added`` for a bucket without
    readings before, else ``changed``.  Stored rollups stay equal to those of
    all readings cleaned at once if these rows replace theirs.
    """
    history = _before(spark, f"{state}/readings", _fields(spec, rollup_columns_read(spec)), landing).drop(LANDING)
    rows = _first_readings(landed, spec)
    known = prune_to(history, [DAY], touched_partitions(rows, [DAY])).select(*KEY)
    fresh = stage(rows.join(known, list(KEY), "left_anti").select(*rows.columns), spark, f"landed-{spec.name}", rows.schema)
    touched = fresh.select(*STATION_DAY).distinct()

    # The newest version of each station-day's last values, for the landing's stations.
    versions = _before(spark, f"{state}/last", _fields(spec, [STATION, *spec.fill_columns]), landing)
    newest = F.max_by(F.struct(*spec.fill_columns), LANDING).alias("_v")
    held = versions.join(fresh.select(STATION).distinct(), STATION, "left_semi").groupBy(*STATION_DAY).agg(newest).select(*STATION_DAY, "_v.*")
    same_days = prune_to(history, [DAY], touched_partitions(touched, [DAY])).join(touched, list(STATION_DAY), "left_semi")
    renewed = stage(last_values(same_days.unionByName(fresh), spec), spark, f"last-{spec.name}")
    last = held.join(touched, list(STATION_DAY), "left_anti").unionByName(renewed)

    starts = start_values(last, spec, "start").join(start_values(held, spec, "start_before"), list(STATION_DAY), "left")
    starts = starts.join(touched.withColumn("_touched", F.lit(True)), list(STATION_DAY), "left")
    shifted = ~F.col("start").eqNullSafe(F.col("start_before"))
    affected = stage(starts.where(F.col("_touched") | shifted).drop("_touched"), spark, f"affected-{spec.name}")

    old = prune_to(history, [DAY], touched_partitions(affected, [DAY])).withColumn("landed", F.lit(False))
    filled = _filled(old.unionByName(fresh.withColumn("landed", F.lit(True))).join(affected, list(STATION_DAY)), spec)
    flags = [F.max("altered").alias("altered"), F.max(~F.col("landed")).alias("known")]
    parts = stage(hourly_partials(filled, spec, extra=flags), spark, f"partials-{spec.name}")
    hours = parts.select(F.col(CHUNK).alias("bucket"), STATION, F.lit("hourly").alias("period_type"), "altered", "known")
    days = parts.groupBy(day_of(CHUNK).alias("bucket"), STATION, F.lit("daily").alias("period_type")).agg(F.max("altered").alias("altered"), F.max("known").alias("known"))
    hourly, daily = rollups_from_partials(parts, spec)
    change = F.when(F.col("known"), "changed").otherwise("added").alias("change")
    keys = ["bucket", STATION, "period_type"]
    changed = hourly.unionByName(daily).drop("processed_at").join(hours.unionByName(days).where("altered").select(*keys, change), keys)

    _write(changed, f"{state}/changes", landing)
    _write(renewed, f"{state}/last", landing)
    _write(fresh, f"{state}/readings", landing, DAY)
    return changed


def read_changes(spark: SparkSession, spec: DatasetSpec, state: str) -> DataFrame:
    """The rollups that every landing so far added or changed."""
    columns = [f for f in spec.rollup_schema.fields if f.name != "processed_at"]
    schema = T.StructType([*columns, T.StructField("change", T.StringType()), T.StructField(LANDING, T.LongType())])
    found = read_table(spark, f"{state}/changes", schema) if path_exists(spark, f"{state}/changes") else spark.createDataFrame([], schema)
    keys = ("bucket", STATION, "period_type")
    return found.select(F.timestamp_micros(LANDING).alias(LANDED_AT), *keys, "change", *[f.name for f in columns if f.name not in keys])


def weather_rollup_changes(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """After every landing of weather readings, the hourly and daily rollups it added or changed.

    A ``state`` folder of an earlier run is carried on from: landings that it
    holds already are not taken again.
    """
    use_utc(spark)
    state = state or new_work_path(spark, "landing-state")
    if not path_exists(spark, f"{state}/last"):
        remember(spark, WEATHER, raw(spark, WEATHER, data_dir), state)
    feed = with_arrival_order(read_table(spark, table_path(data_dir, "weather_landings"), T.StructType([*WEATHER.schema, T.StructField(LANDED_AT, T.TimestampType())])))
    done = {r[0] for r in read_table(spark, f"{state}/readings", T.StructType().add(LANDING, "long")).distinct().collect()}
    landing = F.unix_micros(LANDED_AT)
    for (at,) in sorted(touched_partitions(feed.select(landing.alias(LANDING)), [LANDING])):  # one for each landing
        if at not in done:
            rollup_landing(spark, WEATHER, feed.where(landing == at).drop(LANDED_AT), state, at)
    return read_changes(spark, WEATHER, state)
