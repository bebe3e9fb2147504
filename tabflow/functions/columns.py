"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside the
JVM and whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_time(epoch_seconds: str) -> Column:
    """Epoch seconds as a time-zone-free timestamp in UTC.

    Adding seconds to the NTZ epoch keeps the session time zone out of the
    result, unlike ``timestamp_seconds`` whose fields follow the session.
    """
    return F.expr(f"timestampadd(SECOND, `{epoch_seconds}`, {EPOCH_NTZ})")


def local_time(epoch_seconds: str, tz: str = "UTC") -> Column:
    """Epoch seconds as wall-clock time in ``tz`` (a time-zone-free value)."""
    t = utc_time(epoch_seconds)
    if tz.upper() == "UTC":
        return t
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), t)


def time_text(t: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a whole-second, time-zone-free timestamp."""
    return t.cast("string")


def day_of_month(t: Column) -> Column:
    return F.dayofmonth(t)


def hour_of_day(t: Column) -> Column:
    return F.hour(t)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or either is null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def split_tokens(c: str | Column, sep: str = ";") -> Column:
    """Split text at every ``sep``, keeping order, repeats and empty tokens."""
    return F.split(_col(c), _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def predicted_pairs(c: str | Column, entry_sep: str = ";", pair_sep: str = ":") -> Column:
    """Entries of ``cat:prop,prop;cat`` text, each split at every ``pair_sep``."""
    return F.transform(split_tokens(c, entry_sep), lambda e: split_tokens(e, pair_sep))


def first_parts(pairs: Column) -> Column:
    """The first part of every entry, in order."""
    return F.transform(pairs, lambda p: F.element_at(p, 1))


def second_parts(pairs: Column) -> Column:
    """The second part of every entry that has one; later parts are ignored."""
    return F.transform(F.filter(pairs, lambda p: F.size(p) > 1), lambda p: F.element_at(p, 2))


def overlap_count(actual: str | Column, predicted: str | Column) -> Column:
    """Positions of ``actual`` whose token occurs anywhere in ``predicted``.

    Repeats in ``actual`` count each time; repeats in ``predicted`` do not.
    """
    pred = _col(predicted)
    return F.size(F.filter(_col(actual), lambda x: F.array_contains(pred, x)))


def null_or_nan_to(c: str | Column, filler: float) -> Column:
    """Replace null and NaN with ``filler``."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(filler)).otherwise(x)


def truncate_to_long(c: str | Column) -> Column:
    """Truncate toward zero; infinities and values beyond 64 bits become null."""
    return _col(c).try_cast("bigint")


def stable_hash(*cols: str | Column) -> Column:
    """A 64-bit hash of the values, the same on every executor and run."""
    return F.xxhash64(*[_col(c) for c in cols])


def values_digest(*cols: str | Column) -> Column:
    """The SHA-256 digest of the values' texts: equal only if all values are, nulls included."""
    texts = [_col(c).cast("string") for c in cols]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))
