"""Column expressions shared by the warehouse jobs (all JVM-side built-ins)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.specs import EXTRACTED_AT, SourceSpec, snake_case

UNKNOWN_TEXT = "N/A"


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no session or process time zone shifts it."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def conform(df: DataFrame, spec: SourceSpec, keep: tuple[str, ...] = (EXTRACTED_AT,)) -> DataFrame:
    """Rename source columns to snake_case and cast them to the declared types.

    Columns listed in ``spec.trimmed`` lose leading and trailing spaces first, so
    padding never reads as a change.
    """
    cols = []
    for name, dtype in spec.columns:
        c = F.col(name)
        if name in spec.trimmed:
            c = F.trim(c)
        cols.append(c.cast(dtype).alias(snake_case(name)))
    return df.select(*cols, *[F.col(k) for k in keep if k in df.columns])


def _pick(struct_col: Column, fields: list[str]) -> Column:
    return F.struct(*[struct_col.getField(f).alias(f) for f in fields])


def differs(left: Column | str, right: Column | str, fields: list[str], null_safe: bool = True) -> Column:
    """True when any field differs between two structs of the same fields.

    With ``null_safe`` NULL equals NULL and differs from a value; without it a
    change to or from NULL goes unnoticed, like plain ``!=``.
    """
    lft = F.col(left) if isinstance(left, str) else left
    rgt = F.col(right) if isinstance(right, str) else right
    if null_safe:
        # One struct comparison (NULL fields compare equal) keeps the plan small;
        # a long OR of per-field tests makes the optimizer's constraint inference explode.
        return ~_pick(lft, fields).eqNullSafe(_pick(rgt, fields))
    checks = []
    for f in fields:
        a, b = lft.getField(f), rgt.getField(f)
        checks.append(~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False)))
    return reduce(lambda x, y: x | y, checks, F.lit(False))


def differs_cols(fields: list[str], left_prefix: str, right_prefix: str, null_safe: bool = True) -> Column:
    """As :func:`differs`, for flat columns named ``<prefix><field>``."""
    if null_safe:
        a = F.struct(*[F.col(f"{left_prefix}{f}").alias(f) for f in fields])
        b = F.struct(*[F.col(f"{right_prefix}{f}").alias(f) for f in fields])
        return ~a.eqNullSafe(b)
    checks = []
    for f in fields:
        a, b = F.col(f"{left_prefix}{f}"), F.col(f"{right_prefix}{f}")
        checks.append(~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False)))
    return reduce(lambda x, y: x | y, checks, F.lit(False))


def text_or_unknown(c: Column | str) -> Column:
    """Text with NULL (or an uncastable value) shown as 'N/A'; text is kept exactly."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.try_cast("string"), F.lit(UNKNOWN_TEXT))


def amount_or_zero(c: Column | str, dtype: str = "decimal(18,2)", scale: int | None = 2) -> Column:
    """Amount rounded half up to ``scale`` decimals, NULL as 0, in ``dtype``."""
    col = F.col(c) if isinstance(c, str) else c
    if scale is not None:
        col = F.round(col, scale)
    return F.coalesce(col.try_cast(dtype), F.lit(0).cast(dtype))


def cast_or(c: Column | str, dtype: str, default) -> Column:
    """Cast with a default: NULL or an uncastable value becomes ``default`` (dates may keep NULL by passing None)."""
    col = F.col(c) if isinstance(c, str) else c
    if default is None:
        return col.try_cast(dtype)
    return F.coalesce(col.try_cast(dtype), F.lit(default).cast(dtype))


def trim_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip leading and trailing spaces from the given text columns."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def date_key(c: Column | str) -> Column:
    """yyyymmdd as an int; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")
