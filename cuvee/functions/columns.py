"""Pure column expressions. Everything here stays inside Spark's generated code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of the scoring services' local time stamps: month first, 24-hour clock.
LOG_TIME_FORMAT = "MM/dd/yyyy, HH:mm:ss"

TWO_POW_32 = 4294967296.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(key: str | Column, salt: str, seed: int | str = 42) -> Column:
    """A reproducible draw in [0, 1) for each key.

    The first 8 hex digits of ``md5('<seed>:<salt>:<key>')`` read as an unsigned 32-bit integer
    and divided by 2^32. Unlike ``rand`` or ``randomSplit`` it depends only on the key, never on
    partitioning or row order, and any SQL engine with ``md5`` reproduces it.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def uniform_between(low: float, high: float, key: str | Column, salt: str,
                    seed: int | str = 42) -> Column:
    """``low + (high - low) * u`` with ``u`` from :func:`keyed_uniform`; ``low > high`` is allowed."""
    return F.lit(float(low)) + F.lit(float(high) - float(low)) * keyed_uniform(key, salt, seed)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that aggregates skip it as missing rather than spreading it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_to(c: str | Column, decimals: int = 9) -> Column:
    """Round half up to ``decimals`` places (used for fences and cut points)."""
    return F.round(_col(c), decimals)


def encode_type(c: str | Column, mapping: dict[str, int] | None = None,
                default: int = 2) -> Column:
    """Fixed category code with a default: exactly 'red' is 1, anything else (NULL too) is 2."""
    mapping = mapping or {"red": 1}
    expr = None
    for value, code in mapping.items():
        cond = _col(c) == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default)).cast("bigint")


def clean_variety(c: str | Column) -> Column:
    """Species text as recorded -> canonical name: trim white space, drop a leading 'Iris-' in
    any case, then first letter upper case and the rest lower case."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    bare = F.regexp_replace(trimmed, r"(?i)^iris-", "")
    return F.concat(F.upper(F.substring(bare, 1, 1)), F.lower(F.substring(bare, 2, 1 << 30)))


def parse_log_time(c: str | Column) -> Column:
    """Month-first local time text 'MM/DD/YYYY, HH:MM:SS' -> timestamp in the session zone (UTC);
    text that does not match gives NULL."""
    text = _col(c)
    well_formed = text.rlike(r"^\d{2}/\d{2}/\d{4}, \d{2}:\d{2}:\d{2}$")
    return F.when(well_formed, F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)))


def bin_by_cuts(value: str | Column, cuts: Sequence[float] | Column) -> Column:
    """Right-closed bin number: 1 + the number of cuts strictly below the value.

    A value equal to a cut takes the lower bin, equal cuts leave a bin empty without
    renumbering, and NULL stays NULL. ``cuts`` is a list of literals or an array column.
    """
    v = _col(value)
    if isinstance(cuts, Column):
        below = F.aggregate(cuts, F.lit(0), lambda acc, cut: acc + (v > cut).cast("int"))
    else:
        below = F.lit(0)
        for cut in cuts:
            below = below + (v > F.lit(float(cut))).cast("int")
    return F.when(v.isNotNull(), (below + 1).cast("bigint"))
