"""JSON scoring records: parsing request bodies and validating the ten typed fields.

Bodies are parsed once into Spark's VARIANT type and every check is a
built-in expression, so validation runs inside codegen with no Python.
A field is accepted only when its JSON kind fits: integer fields take a
JSON integer, a number with an exactly zero fraction or a string of an optional sign
and digits, within 32 bits; decimal fields take a number or a string of an
optional sign and digits with at most one point; text fields take JSON
strings only.  Rejected fields are listed by name in field order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import is_decimal_text, is_integer_text
from tabml.sources.schemas import RECORD

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parsed_body(body: str | Column) -> Column:
    """The body as VARIANT; NULL when it is not one whole JSON value (white space around it is allowed).

    Spark's parser stops after the first value and ignores what follows.  The
    body is therefore parsed as the first element of a list whose second and
    last element is a digest of the body: with more text behind the value, that
    element is not where it should be.
    """
    c = F.col(body) if isinstance(body, str) else body
    both = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), F.md5(c), F.lit('"]')))
    whole = F.try_variant_get(both, "$[1]", "string") == F.md5(c)
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def allow_repeated_keys(df: DataFrame) -> None:
    """Let the session parse objects that repeat a key, which are valid JSON; the last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def body_kind(v: Column, body: str | Column = "body") -> Column:
    """'object', 'array' or 'invalid' (not JSON, or a scalar or null).

    For valid JSON the first character after JSON white space decides, which
    avoids deriving the schema of a whole list of records.
    """
    text = F.col(body) if isinstance(body, str) else body
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(v.isNull(), F.lit("invalid"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .otherwise(F.lit("invalid"))
    )


def body_records(v: Column, kind: Column) -> Column:
    """The records of a body as array<variant>: the object alone, or the array's elements."""
    return (
        F.when(kind == "object", F.array(v))
        .when(kind == "array", F.try_variant_get(v, "$", "array<variant>"))
    )


def _is_numeric(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def _int_value(x: Column, kind: Column) -> Column:
    text = F.try_variant_get(x, "$", "string")
    # Numbers with an exponent are doubles; others are exact, and their digits are checked as text.
    double = F.try_variant_get(x, "$", "double")
    from_double = F.when((double == F.floor(double)) & double.between(INT_MIN, INT_MAX), double.cast("int"))
    digits = F.regexp_extract(text, r"^(-?[0-9]+)(?:\.0*)?\z", 1)
    return (
        # Nearly all values are of this kind, and need no detour by way of text.
        F.when(kind == "BIGINT", F.try_variant_get(x, "$", "int"))
        .when(kind == "STRING", F.when(is_integer_text(text), text.try_cast("int")))
        .when(kind.isin("DOUBLE", "FLOAT"), from_double)
        .when(_is_numeric(kind), digits.try_cast("int"))
    )


def _double_value(x: Column, kind: Column) -> Column:
    """Numbers beyond the range of a double are no usable values."""
    text = F.try_variant_get(x, "$", "string")
    value = F.when(kind == "STRING", F.when(is_decimal_text(text), text.try_cast("double"))).when(
        _is_numeric(kind), F.try_variant_get(x, "$", "double")
    )
    return F.when(F.abs(value) < float("inf"), value)


def _string_value(x: Column, kind: Column) -> Column:
    return F.when(kind == "STRING", F.try_variant_get(x, "$", "string"))


def with_typed_fields(df: DataFrame, record: str) -> DataFrame:
    """Add the ten record fields of the VARIANT column ``record``, typed, NULL where unacceptable.

    All fields are taken from the record in one pass, and each one's JSON kind is
    computed once (separate projections, so the optimizer does not repeat them per
    use).  A record that is no object has none of them.
    """
    names = [f.name for f in RECORD]
    keep = [c for c in df.columns if c != record]
    fields = F.try_variant_get(F.col(record), "$", f"struct<{','.join(f'{n}:variant' for n in names)}>")
    raw = df.select(*keep, fields.alias("_x"))
    kinds = raw.select("*", *[F.schema_of_variant(F.col(f"_x.{n}")).alias(f"_k_{n}") for n in names])
    typed = []
    for f in RECORD:
        x, k = F.col(f"_x.{f.name}"), F.col(f"_k_{f.name}")
        if f.dataType.typeName() == "integer":
            value = _int_value(x, k)
        elif f.dataType.typeName() == "double":
            value = _double_value(x, k)
        else:
            value = _string_value(x, k)
        typed.append(value.alias(f.name))
    return kinds.select(*keep, *typed)


def validate_records(requests: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of each body (or one row for an unusable body), typed and checked.

    Returns ``keep``, record_index (NULL for an unusable body), valid, errors
    and the ten typed fields.
    """
    allow_repeated_keys(requests)
    v = parsed_body("body")
    kind = body_kind(v)
    with_records = requests.select(*keep, kind.alias("_kind"), body_records(v, kind).alias("_records"))
    exploded = with_records.select(
        *keep, "_kind", F.posexplode_outer("_records").alias("record_index", "_record")
    )
    # An array with no elements has no records; an unusable body keeps one row.
    exploded = exploded.filter((F.col("_kind") == "invalid") | F.col("record_index").isNotNull())
    typed = with_typed_fields(exploded.select(*keep, "_kind", "record_index", "_record"), "_record")
    names = [f.name for f in RECORD]
    failed = F.when(
        F.col("_kind") == "invalid", F.array(F.lit("body"))
    ).otherwise(
        F.filter(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names]), lambda e: e.isNotNull())
    )
    checked = typed.select(*keep, F.col("record_index").cast("int").alias("record_index"), failed.alias("errors"), *names)
    return checked.select(*keep, "record_index", (F.size("errors") == 0).alias("valid"), "errors", *names)
