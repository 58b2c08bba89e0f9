"""Boilerplate lines found through a log-template tree and dropped.

A line goes down a tree of fixed depth: by its number of words, then by its
leading words, words with digits counting as variable. In leaves that recur, a
word stays in the template where it recurs at its place, and counts as a
variable field elsewhere. Lines whose template recurs across documents go.

Documents that are copies of each other would make every line recur. So what
is counted is families, told by what stands around the line in question: the
longest line that few documents have, where such lines make up a third or more
of the rest of the text. A text whose rest is mostly widespread too is taken
for a copy; its family is the longest of those other lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.storage import stored


def _leaf(line: Column, depth: int) -> Column:
    leading = F.regexp_replace(F.substring_index(line, " ", depth), r"\S*[0-9]\S*", "<*>")
    return F.when(F.trim(line) != "", F.xxhash64(F.size(F.split(line, " ")), leading))


def _lines(docs: DataFrame, text_col: str, depth: int) -> DataFrame:
    """``doc, place, line, leaf, head, size`` of every line that holds more than blanks."""
    split = docs.select(F.xxhash64(*docs.columns).alias("doc"), F.split(text_col, "\n").alias("lines"))
    placed = split.withColumn("leaves", F.transform("lines", lambda x: _leaf(x, depth)))
    return (placed.select("doc", F.posexplode(F.arrays_zip("lines", "leaves")).alias("place", "at"))
            .select("doc", "place", F.col("at.lines").alias("line"), F.col("at.leaves").alias("leaf"),
                    F.xxhash64(F.substring("at.lines", 1, 80)).alias("head"), F.length("at.lines").alias("size")).where("leaf is not null"))


def _recurring(rows: DataFrame, keys: list[str], families: int, source: str = "family") -> DataFrame:
    """The keys found in at least so many sources; repeats are merged before they are shuffled."""
    return rows.select(*keys, source).distinct().groupBy(*keys).count().where(F.col("count") >= families).select(*keys)


def _with_family(some: DataFrame, lines: DataFrame, families: int) -> DataFrame:
    """``some`` of the lines, each with the family that the other lines of its document tell."""
    widespread = _recurring(lines, ["head"], families, "doc").withColumn("wide", F.lit(True))
    line, wide = F.struct("size", "head"), F.col("wide").isNotNull()
    around = (lines.select("doc", "head", "size").join(widespread, "head", "left").groupBy("doc")
              .agg(F.sum("size").alias("total"), F.sum(F.when(~wide, F.col("size")).otherwise(0)).alias("rare"), F.max(F.when(~wide, line)).alias("own"),
                   F.slice(F.sort_array(F.collect_set(F.when(wide, line)), False), 1, 2).alias("others")))
    other = F.filter("others", lambda x: x["head"] != F.col("head"))
    family = F.when((F.col("rare") > 0) & (3 * F.col("rare") >= F.col("total") - F.col("size")), F.col("own.head")).otherwise(F.get(other, F.lit(0))["head"])
    return some.join(around, "doc").select("doc", F.coalesce(family, F.lit(0)).alias("family"), "place", "line", "leaf")


def drop_boilerplate(docs: DataFrame, families: int = 10, depth: int = 3, constant_share: float = 0.6, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, the texts without lines whose template recurs in ``families`` families.

    A template needs at least ``constant_share`` of its words fixed. Blank lines
    and null texts stay as they are; a text of boilerplate only becomes empty.
    """
    lines = stored(_lines(docs, text_col, depth), "lines")
    frequent = lines.join(_recurring(lines, ["leaf"], families, "doc"), "leaf", "left_semi")
    told = stored(_with_family(frequent, lines, families), "families")
    crowded = told.join(_recurring(told, ["leaf"], families), "leaf", "left_semi")
    words = crowded.select("doc", "family", "place", "leaf", F.posexplode(F.split("line", " ")).alias("slot", "word"))
    fixed = _recurring(words, ["leaf", "slot", "word"], families).withColumn("fixed", F.lit(True))
    templates = (words.join(fixed, ["leaf", "slot", "word"], "left").groupBy("doc", "family", "place", "leaf")
                 .agg(F.avg(F.when(F.col("fixed"), 1.0).otherwise(0.0)).alias("share"),
                      F.sum(F.when(F.col("fixed"), F.xxhash64("slot", "word") % (1 << 40))).alias("template"))
                 .where(F.col("share") >= constant_share))
    dropped = (templates.join(_recurring(templates, ["leaf", "template"], families), ["leaf", "template"], "left_semi")
               .groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("place").alias("_places")))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_places", i)), "\n")
    return (docs.withColumn("_doc", F.xxhash64(*docs.columns)).join(dropped, "_doc", "left")
            .withColumn(text_col, F.when(F.col("_places").isNull(), F.col(text_col)).otherwise(kept)).select(docs.columns))
