"""Mention edges: which candidate profiles each mention post names.

Handles are looked up by ``functions.lookup``: against a literal set, with no
join and no shuffle, while there are few enough candidates, and by a join for
any number. A handle named twice in one post yields one edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.lookup import explode_known

EDGE_COLUMNS = ["id", "handle", "author", "sentiment", "ts"]


def mention_edges(posts: DataFrame, profiles: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per post and profile handle equal to one of its mentions (case-sensitive)."""
    return explode_known(posts, F.col("mentions"), profiles.select("handle"), "handle").select(*EDGE_COLUMNS, *carry)


def substrings(s: Column, shortest: int, longest: int) -> Column:
    """All substrings of ``s`` whose length lies in ``[shortest, longest]``."""
    n = F.length(s)

    def of_length(size: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), n - size + 1), lambda start: s.substr(start, size))

    parts = F.flatten(F.transform(F.sequence(F.lit(shortest), F.least(F.lit(longest), n)), of_length))
    return F.when(s.isNotNull() & (n >= shortest), parts).otherwise(F.array().cast("array<string>"))


def mention_edges_substring(posts: DataFrame, profiles: DataFrame,
                            carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per post and profile handle occurring inside any of its mentions (case-sensitive).

    Each mention is cut into its substrings with lengths between the shortest
    and longest profile handle; those that are handles are the edges. The work
    per mention is bounded by the handle lengths, not by the number of
    candidates.
    """
    shortest, longest = profiles.agg(F.min(F.length("handle")), F.max(F.length("handle"))).first()
    pieces = F.flatten(F.transform(F.coalesce(F.col("mentions"), F.array().cast("array<string>")),
                                   lambda m: substrings(m, shortest or 1, longest or 1)))
    return explode_known(posts, pieces, profiles.select("handle"), "handle").select(*EDGE_COLUMNS, *carry)
