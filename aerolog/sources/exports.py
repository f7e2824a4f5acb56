"""Exports of filtered history: CSV with labelled columns and JSON lines.

Rows are written newest first.  A CSV download is one file, so one task sorts
and writes it; the sort spills to disk, so memory stays flat however many rows
match.  Bulk exports (``single_file=False``) sort in parallel and write the
sorted ranges as ordered part files, as the JSON lines export always does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.functions.display import iso_utc, shortest
from aerolog.specs import STATION, TIME, DatasetSpec


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col(TIME).desc(), F.col(STATION).asc())


def _csv_cells(df: DataFrame, spec: DatasetSpec) -> list:
    cells = []
    for source, header in spec.csv_columns:
        c = F.col(source)
        dtype = df.schema[source].dataType
        if source == TIME:
            text = iso_utc(c)
        elif isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType)):
            text = shortest(c)
        else:
            text = c
        cells.append(text.alias(header))
    return cells


def csv_frame(df: DataFrame, spec: DatasetSpec, single_file: bool = False) -> DataFrame:
    """The export's text cells, the header row first, then the rows newest first.

    The header travels as the first data row (sort key 0), so it lands at the
    head of the first output file whether the rows are written as one file or
    as ordered part files.
    """
    headers = [h for _, h in spec.csv_columns]
    rows = df.select(
        F.lit(1).alias("_part"), F.col(TIME).alias("_t"), F.col(STATION).alias("_s"), *_csv_cells(df, spec)
    )
    head = rows.sparkSession.range(1).select(
        F.lit(0).alias("_part"),
        F.lit(None).cast(T.TimestampType()).alias("_t"),
        F.lit(None).cast(T.StringType()).alias("_s"),
        *[F.lit(h).alias(h) for h in headers],
    )
    order = [F.col("_part"), F.col("_t").desc(), F.col("_s").asc()]
    everything = head.unionByName(rows)
    ordered = everything.repartition(1).sortWithinPartitions(*order) if single_file else everything.orderBy(*order)
    # Headers such as "PM2.5" hold dots, so they are quoted as column names.
    return ordered.select(*[F.col(f"`{h}`") for h in headers])


def export_csv(df: DataFrame, spec: DatasetSpec, path: str, single_file: bool = True) -> str:
    """Write every row of ``df`` as CSV with one header line; returns the folder.

    Null is an empty field; a field holding a comma, quote or line break is
    quoted, with quotes doubled.  With ``single_file`` (a download) one
    task sorts and writes everything; otherwise every task writes its sorted range as its own part file, and the parts in
    name order form the file (the header heads the first part).
    """
    (
        csv_frame(df, spec, single_file).write.mode("errorifexists")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def read_csv_export(spark: SparkSession, spec: DatasetSpec, path: str) -> DataFrame:
    """Read an export back as strings, columns named in header order, header line dropped."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in spec.csv_names])
    rows = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", "")
        .csv(path)
    )
    is_header = None
    for name, (_, header) in zip(spec.csv_names, spec.csv_columns):
        c = F.col(name) == F.lit(header)
        is_header = c if is_header is None else is_header & c
    return rows.where(~F.coalesce(is_header, F.lit(False)))


def _json_scalar(c: Column) -> Column:
    """JSON text of one value: that of a one-element array without its brackets."""
    text = F.to_json(F.array(c))
    return text.substr(F.lit(2), F.length(text) - 2)


def _json_value(c: Column, dtype: T.DataType) -> Column:
    """One JSON value: numbers bare (NaN as the bare token NaN), text escaped, null as null."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        number = _json_scalar(c)
        return (
            F.when(c.isNull(), F.lit("null"))
            .when(F.isnan(c), F.lit("NaN"))
            .when(c == F.lit(float("inf")), F.lit("Infinity"))
            .when(c == F.lit(float("-inf")), F.lit("-Infinity"))
            .otherwise(number)
        )
    if isinstance(dtype, T.TimestampType):
        c = iso_utc(c)
    return F.coalesce(_json_scalar(c), F.lit("null"))


def json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row, keys in column order, nulls kept."""
    parts = []
    for f in df.schema.fields:
        key = F.lit(f'"{f.name}":')
        parts.append(F.concat(key, _json_value(F.col(f.name), f.dataType)))
    return df.select(F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}")).alias("value"))


def export_json(df: DataFrame, path: str) -> str:
    """Write every row of ``df`` as JSON lines, newest first; returns the folder."""
    json_lines(_newest_first(df)).write.mode("errorifexists").text(path)
    return path


def read_json_export(spark: SparkSession, spec: DatasetSpec, path: str) -> DataFrame:
    """Read a JSON export back: timestamp as text, other columns as declared."""
    fields = [
        T.StructField(f.name, T.StringType() if f.name == TIME else f.dataType, True) for f in spec.schema.fields
    ]
    return (
        spark.read.schema(T.StructType(fields))
        .option("allowNonNumericNumbers", "true")
        .option("mode", "FAILFAST")
        .json(path)
    )
