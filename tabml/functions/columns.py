"""Column expressions: derived features, title rules, key hashing.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Training title rule: letters directly after a space and directly before a dot.
TITLE_PATTERN = r" ([A-Za-z]+)\."
# Scoring-client title rule: text after a comma (and its white space) up to the next dot.
CLIENT_TITLE_PATTERN = r",\s*([^.]*)\."


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_size(*cols: str | Column, offset: int = 1) -> Column:
    """Sum of the counts plus ``offset``; NULL when any part is NULL (``SibSp + Parch + 1``)."""
    total = F.lit(offset)
    for c in cols:
        total = total + _col(c)
    return total.cast("int")


def indicator(condition: Column) -> Column:
    """1 when the condition holds, else 0 (a NULL condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def extract_title(name: str | Column) -> Column:
    """First run of ASCII letters between a space and a dot; '' without a match, NULL for NULL."""
    return F.regexp_extract(_col(name), TITLE_PATTERN, 1)


def extract_or_default(col: str | Column, pattern: str, default: str, group: int = 1) -> Column:
    """Capture ``group`` of ``pattern``, or ``default`` when there is no match or the input is NULL."""
    c = _col(col)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group)).otherwise(F.lit(default))


def client_title(name: str | Column, default: str = "Mr") -> Column:
    """Title by the scoring client's rule, defaulting to ``default``."""
    return extract_or_default(name, CLIENT_TITLE_PATTERN, default)


def fill_sentinel(col: str | Column, token: str = "Unknown") -> Column:
    """Replace NULL with a marker value; other values, blank text included, are kept."""
    return F.coalesce(_col(col), F.lit(token))


def finite_or_null(col: str | Column) -> Column:
    """NaN becomes NULL so that aggregates and fills treat both as missing."""
    c = _col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def key_bucket(key: str | Column, salt: str, modulus: int = 100) -> Column:
    """Bucket of a key: first 8 hex digits of md5('<salt>:<key>') as an unsigned integer, mod ``modulus``.

    Depends only on the key, so it is the same whatever the partitioning or
    row order, and it is easy to state in any SQL engine.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(modulus)).cast("int")


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def is_integer_text(col: str | Column) -> Column:
    """True for an optional sign followed by digits, nothing else."""
    return _col(col).rlike(r"^[+-]?[0-9]+\z")


def is_decimal_text(col: str | Column) -> Column:
    """True for an optional sign and digits with at most one decimal point."""
    c = _col(col)
    return c.rlike(r"^[+-]?[0-9]*\.?[0-9]*\z") & c.rlike(r"[0-9]")
