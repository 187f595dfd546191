"""Column expressions for staging and measures.

All helpers return ``Column`` objects built from Spark's built-in functions, so
they stay inside whole-stage code generation and push down where possible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

MONEY = DecimalType(18, 2)
SHARE = DecimalType(10, 4)

GRAINS = ("hour", "day", "week", "month", "quarter", "year")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_code(col) -> Column:
    """Trim surrounding spaces and lower-case: the staging form of a code."""
    return F.lower(F.trim(_c(col)))


def normalize_code(col) -> Column:
    """The shared code rule: strip surrounding white space (spaces, tabs and
    line breaks), lower-case, and turn an empty result into NULL."""
    stripped = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    return F.nullif(F.lower(stripped), F.lit(""))


# The same rule as a SQL function body, so SQL models reuse it verbatim.
NORMALIZE_CODE_SQL = r"nullif(lower(regexp_replace(x, '^\\s+|\\s+$', '')), '')"


def day_of(ts) -> Column:
    """Calendar day (UTC wall clock) of a timestamp."""
    return F.to_date(_c(ts))


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (wall-clock timestamps).

    The difference of two ``timestamp_ntz`` values is a day-time interval
    computed without any time zone; its parts are added up exactly.  (Spark's
    ``timestamp_diff`` goes through the session time zone and is off by the
    daylight-saving shift across a transition.)
    """
    iv = _c(end) - _c(start)
    def part(unit):
        return F.extract(F.lit(unit), iv).cast("bigint")
    micros = (part("DAY") * 86_400_000_000 + part("HOUR") * 3_600_000_000 + part("MINUTE") * 60_000_000
              + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("bigint"))
    return micros


# The same computation in SQL text, for SQL models (``{a}`` and ``{b}`` are columns).
MICROS_BETWEEN_SQL = ("(CAST(extract(DAY FROM ({b}) - ({a})) AS BIGINT) * 86400000000 "
                      "+ CAST(extract(HOUR FROM ({b}) - ({a})) AS BIGINT) * 3600000000 "
                      "+ CAST(extract(MINUTE FROM ({b}) - ({a})) AS BIGINT) * 60000000 "
                      "+ CAST(extract(SECOND FROM ({b}) - ({a})) * 1000000 AS BIGINT))")


def order_day(date_col="order_date", ts_col="order_ts") -> Column:
    """An order's day: its order date, or the day of its timestamp when missing."""
    return F.coalesce(_c(date_col), day_of(ts_col))


def month_start(day) -> Column:
    """First instant of the month of a date or timestamp, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(_c(day)), "month").cast("timestamp_ntz")


def time_bucket(col, grain: str) -> Column:
    """Truncate a wall-clock timestamp to a time grain; weeks start on Monday.

    Day and coarser grains go through the calendar date, so the result never
    depends on the session time zone.
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    if grain == "hour":
        return F.date_trunc("hour", _c(col)).cast("timestamp_ntz")
    day = F.to_date(_c(col))
    return (day if grain == "day" else F.trunc(day, grain)).cast("timestamp_ntz")


def to_money(col) -> Column:
    return _c(col).cast(MONEY)


def decimal_ratio(num, den, scale: int = 4, precision: int = 10,
                  operand_type: str = "decimal(20,0)", denominator_type: str | None = None) -> Column:
    """Divide as decimals after aggregation and round half up.

    Operands are cast to ``operand_type`` (whole counts by default; pass the
    money type for amounts).  Narrow operands keep many exact places in the
    quotient, so the final half-up rounding is not distorted by an earlier
    rounding step.  A zero or NULL denominator gives NULL instead of an error.
    """
    n = _c(num).cast(operand_type)
    d = _c(den).cast(denominator_type or operand_type)
    return F.round(F.try_divide(n, d), scale).cast(DecimalType(precision, scale))


def ratio_operand_type(dtype) -> str:
    """Exact decimal type to divide a value of ``dtype``: whole numbers stay whole,
    decimals keep their scale, floating values get ten places."""
    if isinstance(dtype, DecimalType):
        return f"decimal({dtype.precision},{dtype.scale})"
    if isinstance(dtype, IntegralType):
        return "decimal(20,0)"
    return "decimal(38,10)"


def padded_key(parts: list[tuple[Column, int]]) -> Column:
    """Concatenate zero-padded numeric parts into one business key.

    Each part is trimmed; it must be all ASCII digits and no wider than its pad,
    otherwise the whole key is NULL (never truncated, as ``lpad`` would do).
    """
    pieces, valid = [], F.lit(True)
    for col, width in parts:
        v = F.trim(col)
        ok = v.isNotNull() & v.rlike(f"^[0-9]{{1,{width}}}\\z")
        valid = valid & ok
        pieces.append(F.lpad(v, width, "0"))
    return F.when(valid, F.concat(*pieces))


def hash_key(cols: list) -> Column:
    """SHA-256 surrogate key that cannot collide by concatenation.

    Each field is written as ``<utf8 byte length>:<value>``, or ``~`` for NULL,
    and the fields are joined with ``|`` before hashing.
    """
    encoded = [
        F.when(_c(c).isNull(), F.lit("~"))
        .otherwise(F.concat(F.octet_length(_c(c)).cast("string"), F.lit(":"), _c(c)))
        for c in cols
    ]
    return F.sha2(F.concat_ws("|", *encoded), 256)


def fiscal_quarter(day, start_month: int = 2) -> tuple[Column, Column, Column]:
    """Fiscal (year, quarter, quarter start) for years starting on ``start_month``.

    A fiscal year is named by the calendar year it ends in.
    """
    d = F.to_date(_c(day))
    shifted = F.add_months(d, 12 - (start_month - 1)) if start_month > 1 else d
    fy = F.year(shifted) if start_month > 1 else F.year(d)
    months_in = F.pmod(F.month(d) - start_month, 12)
    fq = (months_in / 3).cast("int") + 1
    q_start = F.add_months(F.trunc(d, "month"), -(months_in % 3))
    return fy.cast("int"), fq.cast("int"), q_start


def grain_key_concat(parts: list[tuple[Column, int]]) -> Column:
    """Business key from zero-padded parts; a part wider than its pad gives NULL."""
    return padded_key(parts)


def grain_key_hash(cols: list) -> Column:
    """Surrogate key hashed from fields, safe against concatenation collisions."""
    return hash_key(cols)


def custom_granularity(ts, interval_micros: int, origin: str = "1970-01-01 00:00:00") -> Column:
    """User-defined buckets of a fixed length: the start of the ``interval_micros``-long
    bucket, counted from ``origin``, that holds each wall-clock timestamp."""
    start = F.lit(origin).cast("timestamp_ntz")
    offset = micros_between(start, _c(ts))
    k = F.floor(offset / F.lit(interval_micros))
    return F.timestamp_add("MICROSECOND", k * F.lit(interval_micros), start)


def population_filter(df, predicates: list[Column]):
    """Rows that meet every business predicate (a NULL result leaves a row out)."""
    for p in predicates:
        df = df.where(p)
    return df


def conform_types(df, types: dict[str, str]):
    """Cast columns to their declared types; returns ``(conformed, bad_counts)`` where
    ``bad_counts`` is a one-row DataFrame counting values that did not convert."""
    conformed = df.select(*[_c(c).try_cast(types[c]).alias(c) if c in types else _c(c)
                            for c in df.columns])
    bad = df.agg(*[F.count_if(_c(c).isNotNull() & _c(c).try_cast(t).isNull()).alias(c)
                   for c, t in types.items()])
    return conformed, bad
