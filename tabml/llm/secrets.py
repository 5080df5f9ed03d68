"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Keys and tokens look random in the alphabet they are written in, words and
names don't.  Long mixed strings are tested for equal use of their alphabet,
for runs of high and low symbols and for correlation of neighbours.  A string is
dropped if the tests reject randomness.  The rejections over all texts are held
to a false-discovery rate, in which longer strings, where the tests see more,
weigh more.  Everything runs in built-in SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.storage import stored
from tabml.operators.cumulative import running_sums

_ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with one start are listed: pattern, a quick test
#: whether a text can hold it, and the fewest characters of the match (for "assign" of its value).
KINDS = {
    "assign": (_ASSIGN, r"(?i)(?:passw|secret|token|api_?key)", 6),
    "access": (r"AKIA[A-Z0-9]+", "AKIA", 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", "[0-9a-f]{24}", 24),
    "random": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}", "[A-Za-z0-9+/_-]{20}", 20),
}
#: Symbols by their value in the encodings; a smaller encoding uses the first ones.
SYMBOLS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/"


def _matches(kind: str, text: Column) -> Column:
    """All matches of one kind, each with its number, its value and the length of the text since the last one."""
    pattern, quick, _ = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    listed = F.transform(
        F.arrays_zip(gaps.alias("gap"), found.alias("value")),
        lambda match, n: F.struct(
            F.lit(kind).alias("kind"), n.alias("n"), match["gap"].alias("gap"), match["value"].alias("value")
        ),
    )
    # The last part of the text has no match after it.
    return F.when(text.rlike(quick), F.filter(listed, lambda m: m["value"].isNotNull())).otherwise(
        F.array().cast(_MATCHES)
    )


_MATCHES = "array<struct<kind: string, n: int, gap: int, value: string>>"


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value beyond ``z`` in size (Abramowitz and Stegun 7.1.26)."""
    x = F.abs(z) / 2**0.5
    t = 1 / (1 + 0.3275911 * x)
    series = reduce(
        lambda total, c: (total + c) * t, [1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592], F.lit(0.0)
    )
    return F.greatest(series * F.exp(-x * x), F.lit(1e-300))


def with_randomness(strings: DataFrame) -> DataFrame:
    """Add ``chance``: how likely a random string of the same encoding is as uneven as ``value``.

    The encoding is the smallest of hexadecimal, letters of one case with digits,
    and base 64 that holds the string.  Three tests are combined: equal use of the
    symbols (chi-squared), runs of high and low symbols, and correlation of
    neighbours.  Strings that lack a digit, or letters, are words or numbers and
    get 0; null values get null.
    """
    plain = F.translate(F.rtrim(F.col("value"), F.lit("=")), "-_", "+/")
    strings = strings.withColumn("_text", plain)
    one_case = (F.lower("_text") == F.col("_text")) | (F.upper("_text") == F.col("_text"))
    strings = strings.withColumn("_text", F.when(one_case, F.lower("_text")).otherwise(F.col("_text")))
    size = F.when(F.col("_text").rlike("^[0-9a-f]+$"), 16.0).when(F.col("_text").rlike("^[0-9a-z]+$"), 36.0)
    squares = F.aggregate(
        F.split(F.lit(SYMBOLS), ""),
        F.lit(0.0),
        lambda total, c: total + F.pow(F.length("_text") - F.length(F.replace(F.col("_text"), c, F.lit(""))), F.lit(2)),
    )
    strings = strings.withColumns(
        {"_size": size.otherwise(64.0), "_length": F.length("_text").cast("double"), "_squares": squares}
    )
    names = ["runs", "high", "sum", "squares", "products"]
    start = F.struct(F.lit(None).cast("double").alias("last"), *[F.lit(0.0).alias(c) for c in names])

    def step(seen: Column, symbol: Column) -> Column:
        x = F.instr(F.lit(SYMBOLS), symbol) - 0.5 - F.col("_size") / 2
        changed = seen["last"].isNull() | ((seen["last"] > 0) != (x > 0))
        added = [changed.cast("double"), (x > 0).cast("double"), x, x * x, F.coalesce(seen["last"] * x, F.lit(0.0))]
        return F.struct(x.alias("last"), *[(seen[c] + v).alias(c) for c, v in zip(names, added)])

    strings = strings.withColumn("_seen", F.aggregate(F.split("_text", ""), start, step))
    n, size, high = F.col("_length"), F.col("_size"), F.col("_seen.high")
    uneven = (size / n * F.col("_squares") - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    expected = 2 * high * (n - high) / n + 1
    spread = F.sqrt((expected - 1) * (expected - 2) / (n - 1))
    mean = F.col("_seen.sum") / n
    related = F.try_divide(F.col("_seen.products") / n - mean * mean, F.col("_seen.squares") / n - mean * mean)
    strings = strings.withColumn(
        "_tests", F.array(uneven, F.try_divide(F.col("_seen.runs") - expected, spread), related * F.sqrt(n))
    )
    worst = F.array_min(F.transform("_tests", lambda z: _upper_tail(F.coalesce(z, F.lit(99.0)))))
    mixed = F.col("_text").rlike("[0-9]") & F.col("_text").rlike("[A-Za-z]")
    chance = F.when(mixed, F.least(3 * worst, F.lit(1.0))).when(F.col("_text").isNotNull(), 0.0)
    return strings.withColumn("chance", chance).drop(
        "_text", "_size", "_length", "_squares", "_seen", "_tests"
    )


def _rejected(tested: DataFrame, rate: float) -> float:
    """Largest weighted chance at which randomness is rejected (Benjamini and Hochberg, weights by length)."""
    ranked = tested.groupBy("weighted").agg(F.count("*").alias("strings"))
    sums = running_sums(ranked, [], "weighted", ["strings"])
    passed = sums.where(F.col("weighted") <= rate * F.col("strings_cum") / F.col("strings_total"))
    return passed.agg(F.max("weighted")).first()[0] or 0.0


def find_secrets(
    docs: DataFrame, rate: float = 0.05, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and the ``spans`` of secrets in every row's whole text.

    A span has a ``kind`` (see ``KINDS``), ``start`` and ``end`` in characters, end
    exclusive, sorted by start and kind.  The first three kinds are found by
    their form alone.  "random" ones pass the randomness tests and overlap no
    other span; ``rate`` bounds the share of random strings among those that the
    tests drop.  Null and empty texts have no spans; repeated rows have equal ones.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = F.concat(*[_matches(kind, F.col("text")) for kind in KINDS])
    rows = (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"))
        .select("row", "doc_id", F.explode_outer(found).alias("match"))
        .select("row", "doc_id", "match.*")
    )
    size = F.length("value")
    upto = Window.partitionBy("row", "kind").orderBy("n")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    measured = F.when(F.col("kind") == "assign", F.length(F.regexp_extract("value", _ASSIGN, 2))).otherwise(size)
    least = F.element_at(F.create_map(*[F.lit(x) for k, v in KINDS.items() for x in (k, v[2])]), F.col("kind"))
    placed = (
        rows.withColumn("end", F.sum(F.col("gap") + size).over(upto))
        .withColumn("start", F.col("end") - size)
        .withColumn("order", order)
        .withColumn("sure", (F.col("kind") != "random") & (measured >= least))
    )
    # A candidate overlaps a sure span if one that starts no later ends after its start, or one starts inside it.
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    reached = F.coalesce(F.max(F.when(F.col("sure"), F.col("end"))).over(before), F.lit(0))
    coming = F.min(F.when(F.col("sure"), F.col("start"))).over(after)
    free = (reached <= F.col("start")) & (coming.isNull() | (coming >= F.col("end")))
    candidate = (F.col("kind") == "random") & free
    spans = stored(
        with_randomness(placed.withColumn("value", F.when(candidate, F.col("value")))).select(
            "row", "doc_id", "kind", "order", "start", "end", "sure", "chance"
        )
    )
    tested = spans.where("chance > 0").withColumn("length", F.col("end") - F.col("start"))
    mean = tested.agg(F.avg("length")).first()[0] or 1.0
    weighted = F.col("chance") * mean / (F.col("end") - F.col("start"))
    limit = _rejected(tested.select(weighted.alias("weighted")), rate)
    kept = F.col("sure") | ((F.col("chance") > 0) & (weighted > limit))
    span = F.struct("start", "order", "end", "kind")
    return (
        spans.groupBy("row", "doc_id")
        .agg(F.array_sort(F.collect_list(F.when(kept, span))).alias("spans"))
        .select(
            "doc_id",
            F.transform("spans", lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end")])).alias("spans"),
        )
    )
