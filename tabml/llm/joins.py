"""Joins in which one key may stand in a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of the rows from which a key counts as common; so there are at most as many common keys.
COMMON = 1000


def attach(rows: DataFrame, facts: DataFrame, on: list[str], uses: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, whose keys ``on`` are unique.

    ``uses`` is the column of ``facts`` that says how many rows have its key.
    Keys of over a thousandth of all rows, at most a thousand, are broadcast; the
    others are shuffled, so no task gets more than a thousandth for one key.
    """
    total = facts.agg(F.sum(uses)).first()[0] or 0
    common = F.col(uses) * COMMON > total
    often = F.broadcast(facts.where(common))
    rare = rows.join(often.select(*on), on, "left_anti").join(facts.where(~common), on)
    return rows.join(often, on).unionByName(rare)
