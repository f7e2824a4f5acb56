"""Air Quality Index scoring as native Column expressions.

Everything here is a ``when`` chain or arithmetic on Columns, so it runs
inside whole-stage codegen; there is no Python UDF.  Each public function
takes and returns a DataFrame (or builds a Column) and works on whole tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.specs import POLLUTANTS

# Index bands of the AQI scale, inclusive, low to high.
INDEX_BANDS = ((0, 50), (51, 100), (101, 150), (151, 200), (201, 300), (301, 500))

# Concentration breakpoints per pollutant, inclusive, one band per index band
# above (ozone has no sixth band).  pm25 and pm10 in µg/m³, o3/no2/so2 in ppb,
# co in ppm.
BREAKPOINTS = {
    "pm25": ((0.0, 12.0), (12.1, 35.4), (35.5, 55.4), (55.5, 150.4), (150.5, 250.4), (250.5, 500.4)),
    "pm10": ((0.0, 54.0), (55.0, 154.0), (155.0, 254.0), (255.0, 354.0), (355.0, 424.0), (425.0, 604.0)),
    "o3": ((0.0, 54.0), (55.0, 70.0), (71.0, 85.0), (86.0, 105.0), (106.0, 200.0)),
    "no2": ((0.0, 53.0), (54.0, 100.0), (101.0, 360.0), (361.0, 649.0), (650.0, 1249.0), (1250.0, 2049.0)),
    "so2": ((0.0, 35.0), (36.0, 75.0), (76.0, 185.0), (186.0, 304.0), (305.0, 604.0), (605.0, 1004.0)),
    "co": ((0.0, 4.4), (4.5, 9.4), (9.5, 12.4), (12.5, 15.4), (15.5, 30.4), (30.5, 50.4)),
}

# Category names by upper index limit; anything else (negative or over 500) is Hazardous.
CATEGORIES = (
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
    (300, "Very Unhealthy"),
)
TOP_CATEGORY = "Hazardous"

# Dashboard advisory levels: upper limit, label, colour, health note.  The
# first level with aqi <= limit applies; over 500 takes the last one, and a
# null index takes the first.
ADVISORY_LEVELS = (
    (50, "Good", "#00e400", "Air quality is satisfactory"),
    (100, "Moderate", "#ffff00", "Acceptable air quality"),
    (150, "Unhealthy for Sensitive Groups", "#ff7e00", "Sensitive groups may experience effects"),
    (200, "Unhealthy", "#ff0000", "Everyone may experience health effects"),
    (300, "Very Unhealthy", "#8f3f97", "Health alert: significant risk"),
    (500, "Hazardous", "#7e0023", "Emergency conditions"),
)

# Two-pollutant formula pieces, in exact decimals: (upper limit or None, base,
# band low, band width, index span).  A piece is base + (c - low) / width * span,
# and the first piece whose limit holds applies.
TWO_POLLUTANT_PIECES = {
    "pm25": (
        (Decimal("12"), Decimal("0"), Decimal("0"), Decimal("12"), Decimal("50")),
        (Decimal("35.4"), Decimal("50"), Decimal("12.1"), Decimal("23.3"), Decimal("49")),
        (None, Decimal("100"), Decimal("35.5"), Decimal("19.9"), Decimal("49")),
    ),
    "o3": (
        (Decimal("54"), Decimal("0"), Decimal("0"), Decimal("54"), Decimal("50")),
        (Decimal("70"), Decimal("50"), Decimal("55"), Decimal("15"), Decimal("49")),
        (None, Decimal("100"), Decimal("71"), Decimal("14"), Decimal("49")),
    ),
}

NO_POLLUTANT = "none"


def sub_index(pollutant: str, column: str | Column | None = None) -> Column:
    """Integer sub-index of one pollutant by linear interpolation in its band.

    ``(ih - il) / (ch - cl) * (c - cl) + il`` in doubles, rounded half to
    even (``rint``, exact on the binary value).  A value in a gap between bands, below 0, above the top band or NaN
    gives -1; null gives null.
    """
    c = F.col(column or pollutant) if not isinstance(column, Column) else column
    expr = None
    for (cl, ch), (il, ih) in zip(BREAKPOINTS[pollutant], INDEX_BANDS):
        slope = (ih - il) / (ch - cl)
        # rint rounds the double half to even without going through BigDecimal.
        value = F.rint(F.lit(slope) * (c - F.lit(cl)) + F.lit(float(il))).cast(T.IntegerType())
        cond = c.between(F.lit(cl), F.lit(ch))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.when(c.isNull(), F.lit(None).cast(T.IntegerType())).otherwise(expr.otherwise(F.lit(-1)))


def with_sub_indices(df: DataFrame, prefix: str = "sub_") -> DataFrame:
    """Add ``sub_pm25`` ... ``sub_co``."""
    return df.withColumns({f"{prefix}{p}": sub_index(p) for p in POLLUTANTS})


def category(aqi: Column) -> Column:
    """Category label of an integer index; outside 0..500 is Hazardous, null stays null."""
    expr = F.when(aqi.isNull(), F.lit(None).cast(T.StringType()))
    low = 0
    for high, name in CATEGORIES:
        expr = expr.when(aqi.between(low, high), F.lit(name))
        low = high + 1
    return expr.otherwise(F.lit(TOP_CATEGORY))


def band_score(df: DataFrame) -> DataFrame:
    """Add ``aqi``, ``aqi_category`` and ``dominant_pollutant`` from the six concentrations.

    aqi is the highest valid (non-negative) sub-index; the dominant pollutant
    is the first of pm25, pm10, o3, no2, so2, co whose sub-index equals it.
    With no valid sub-index the result is 0, Good, none.  The provider's
    columns, when present, are replaced.
    """
    subs = {p: sub_index(p) for p in POLLUTANTS}
    tmp = df.withColumns({f"_sub_{p}": subs[p] for p in POLLUTANTS})
    valid = {p: F.when(F.col(f"_sub_{p}") >= 0, F.col(f"_sub_{p}")) for p in POLLUTANTS}
    best = F.greatest(*valid.values())
    tmp = tmp.withColumn("_best", best)
    dom = None
    for p in POLLUTANTS:
        cond = valid[p] == F.col("_best")
        dom = F.when(cond, F.lit(p)) if dom is None else dom.when(cond, F.lit(p))
    score = F.coalesce(F.col("_best"), F.lit(0)).cast(T.IntegerType())
    out = tmp.withColumns(
        {
            "aqi": score,
            "dominant_pollutant": F.coalesce(dom, F.lit(NO_POLLUTANT)),
        }
    ).withColumn("aqi_category", category(F.col("aqi")))
    return out.drop("_best", *[f"_sub_{p}" for p in POLLUTANTS])


def categorize(df: DataFrame, column: str = "aqi") -> DataFrame:
    """Replace ``aqi_category`` with the label of the integer index."""
    return df.withColumn("aqi_category", category(F.col(column)))


#: Up to here a piece is computed in exact decimals; above it every index is far over 500.
EXACT_LIMIT = 1e6


def _piece(column: str, pieces) -> Column:
    """The pollutant's piece, rounded half to even; null and NaN give null.

    The piece is chosen on the double itself and multiplied before it is
    divided, so exact halves stay exact.
    """
    c = F.col(column)
    exact = c.try_cast(T.DecimalType(22, 15))
    expr = None
    for limit, base, low, width, span in pieces:
        value = F.bround(F.lit(base) + (exact - F.lit(low)) * F.lit(span) / F.lit(width), 0).cast(T.DoubleType())
        if limit is None:
            rough = F.rint(F.lit(float(base)) + (c - F.lit(float(low))) * F.lit(float(span) / float(width)))
            expr = expr.otherwise(F.when(c > F.lit(EXACT_LIMIT), rough).otherwise(value))
        else:
            cond = c <= F.lit(float(limit))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.when(~F.isnan(c), expr)


def two_pollutant_score(df: DataFrame, pm25: str = "pm25", o3: str = "o3") -> DataFrame:
    """Add ``aqi``, ``aqi_category`` and ``dominant_pollutant`` from PM2.5 and ozone only.

    Each piece is evaluated in exact decimals and rounded half to even; the
    larger wins (pm25 on a tie), held within 0..500.  A null or NaN pollutant
    is left out; with both missing all three are null.
    """
    p = _piece(pm25, TWO_POLLUTANT_PIECES["pm25"])
    o = _piece(o3, TWO_POLLUTANT_PIECES["o3"])
    tmp = df.withColumns({"_p": p, "_o": o})
    best = F.greatest(F.col("_p"), F.col("_o"))
    # greatest/least skip nulls, so a missing score is kept null explicitly.
    aqi = F.when(best.isNotNull(), F.least(F.greatest(best, F.lit(0.0)), F.lit(500.0))).cast(T.IntegerType())
    dom = (
        F.when(F.col("_p").isNull() & F.col("_o").isNull(), F.lit(None).cast(T.StringType()))
        .when(F.col("_o").isNull() | (F.col("_p") >= F.col("_o")), F.lit("pm25"))
        .otherwise(F.lit("o3"))
    )
    out = tmp.withColumns({"aqi": aqi, "dominant_pollutant": dom}).withColumn("aqi_category", category(F.col("aqi")))
    return out.drop("_p", "_o")


def advisory(df: DataFrame, column: str = "aqi") -> DataFrame:
    """Add ``advisory_label``, ``advisory_color`` and ``advisory_note`` for an index.

    Fractions work; null and negatives give the first level; over 500 the last.
    """
    a = F.col(column)

    def level_of(label, color, note):
        return F.struct(F.lit(label).alias("label"), F.lit(color).alias("color"), F.lit(note).alias("note"))

    level = F.when(a.isNull(), level_of(*ADVISORY_LEVELS[0][1:]))
    for limit, label, color, note in ADVISORY_LEVELS:
        level = level.when(a <= F.lit(limit), level_of(label, color, note))
    level = level.otherwise(level_of(*ADVISORY_LEVELS[-1][1:]))
    tmp = df.withColumn("_level", level)
    return tmp.withColumns(
        {
            "advisory_label": F.col("_level")["label"],
            "advisory_color": F.col("_level")["color"],
            "advisory_note": F.col("_level")["note"],
        }
    ).drop("_level")
