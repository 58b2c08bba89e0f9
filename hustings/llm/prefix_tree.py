"""The tree of prefixes that conversations share, to see which prompts a model need read only once.

A conversation is a row of turn-id columns. One ROLLUP over these columns gives
every prefix of up to ``COLUMNS`` turns with its members, and a second one, over
the prefixes, gives what stands below each. Conversations that go on and still
share their whole prefix enter another block of columns, keyed by the node they
have reached; where one is alone, the rest of it is a plain chain of nodes.

Conversations with equal turns are merged before all this, so that copies cost
one row each. Turns are told apart by 128 bits of their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.storage import stored

COLUMNS = 12
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_as"]


def _turn_id(role: Column, text: Column) -> Column:
    """Identity of a turn and the number of its words."""
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    return F.struct(F.substring(digest, 1, 16).alias("id"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))


def _numbered(turns: DataFrame) -> DataFrame:
    """``conv_id, place, turn``: the turn ids of each conversation, counted from 1."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    ids = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").alias("_at"), _turn_id(role, text).alias("turn"))
    order = Window.partitionBy("conv_id").orderBy(F.col("_at").asc_nulls_first(), "turn")
    return ids.select("conv_id", F.row_number().over(order).alias("place"), "turn")


def _same_conversations(steps: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, first_conv, length``: the smallest conversation with the same turns, for each one."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "place", "turn")).alias(f"h{seed}") for seed in (1, 2)]
    each = steps.groupBy("conv_id").agg(F.count("*").alias("length"), *hashes)
    if conversations is not None:
        listed = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        each = each.join(listed, "conv_id", "full").na.fill(0, ["length", "h1", "h2"])
    each = stored(each, "conversations")
    first = each.groupBy("length", "h1", "h2").agg(F.min("conv_id").alias("first_conv"))
    return each.join(first, ["length", "h1", "h2"]).select("conv_id", "first_conv", "length")


def _prefixes(wide: DataFrame, start: int) -> DataFrame:
    """One row per prefix of the block that begins after ``start`` turns."""
    names = ", ".join(f"t{i}" for i in range(1, COLUMNS + 1))
    groups = wide.sparkSession.sql(f"""
        SELECT base, {names}, {COLUMNS} - bit_count(grouping_id()) AS level, min(first_conv) AS conv_id, sum(copies) AS n_convs,
               count(*) AS n_different, min(length) AS shortest, max(length) AS longest, min_by(first_conv, length) AS shortest_conv
        FROM {{wide}} GROUP BY base, ROLLUP({names})""", wide=wide)
    depth = F.col("level") + start
    words = F.element_at(F.array(F.lit(0), *[F.col(f"t{i}.words") for i in range(1, COLUMNS + 1)]), F.col("level") + 1)
    ids = [F.hex(f"t{i}.id") for i in range(1, COLUMNS + 1)]
    return groups.where((F.col("shortest") >= depth) & ((F.col("level") > 0) | F.lit(start == 0))).select(
        "*", depth.cast("long").alias("depth"),
        F.when(F.col("shortest") == depth, F.col("shortest_conv")).alias("ends_as"),
        (F.col("longest") == depth).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * words).alias("saved"),
        F.md5(F.concat_ws(",", "base", *ids).cast("binary")).alias("path"),
        F.when(F.col("level") > 1, F.md5(F.concat_ws(",", "base", *[F.when(F.col("level") > i, x) for i, x in enumerate(ids, 1)]).cast("binary")))
        .alias("parent_path"))


def _with_subtrees(prefixes: DataFrame, below: DataFrame) -> DataFrame:
    """Sums over the subtree of each prefix of a block; level 0 stands for the node that the block hangs on.

    ``below`` has the sums of what hangs on the block's deepest nodes.
    """
    names = ", ".join(f"t{i}" for i in range(1, COLUMNS + 1))
    below = below.select(F.col("conv_id"), F.lit(COLUMNS).alias("level"), *[F.col(c).alias(f"{c}_below") for c in ("n_children", "n_leaves", "saved_tokens")])
    rows = prefixes.join(below, ["conv_id", "level"], "left").na.fill(0, ["n_children_below", "n_leaves_below", "saved_tokens_below"])
    per_level = ", ".join(f"count_if(level = {i})" for i in range(1, COLUMNS + 1))
    sums = rows.sparkSession.sql(f"""
        SELECT base, {COLUMNS} - bit_count(grouping_id()) AS prefix_level, min(level) AS top_level,
               min_by(struct(conv_id, depth, n_convs, ends_as, parent_path, n_children_below), level) AS top,
               array({per_level}, 0L) AS per_level, sum(leaf + n_leaves_below) AS n_leaves, sum(saved + saved_tokens_below) AS saved_tokens
        FROM {{rows}} GROUP BY base, ROLLUP({names})""", rows=rows)
    own = F.col("top_level") == F.col("prefix_level")
    return sums.where(own | (F.col("prefix_level") == 0)).select(
        "base", F.col("prefix_level").alias("level"), own.alias("own"), "top.*", "n_leaves", "saved_tokens",
        (F.element_at("per_level", F.col("prefix_level") + 1) + F.when(own, F.col("top.n_children_below")).otherwise(0)).alias("n_children"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All shared and unshared prefixes of conversations, and which conversations are the same.

    ``turns`` has ``conv_id, turn, role, text``, ordered by ``turn``, null
    first, equal ones by content; a null role or text counts as empty, and rows
    without ``conv_id`` are left out. ``conversations`` may list ids of which
    some have no turn. Other columns are ignored.

    The first table has a row per distinct sequence of first turns, from the
    empty one: ``conv_id`` (the smallest conversation that begins so),
    ``depth`` (its turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included),
    ``saved_tokens`` (words of the subtree's turns that need no second
    reading) and ``ends_as``, the smallest conversation that ends there, or
    null. The second table has ``conv_id`` and ``ends_as`` of each
    conversation. Without conversations both are empty.
    """
    steps = stored(_numbered(turns), "turns")
    same = stored(_same_conversations(steps, conversations), "same")
    active = same.groupBy(F.col("first_conv")).agg(F.count("*").alias("copies"), F.first("length").alias("length"))
    root = same.agg(F.min("conv_id")).first()[0]
    active = stored(active.withColumn("base", F.lit(root).cast("long")), "active")
    steps = steps.join(active.select(F.col("first_conv").alias("conv_id")), "conv_id", "left_semi")

    blocks, chains, start = [], [], 0
    while start == 0 or not active.isEmpty():
        columns = [F.max(F.when(F.col("place") == start + i, F.col("turn"))).alias(f"t{i}") for i in range(1, COLUMNS + 1)]
        part = steps.where(F.col("place").between(start + 1, start + COLUMNS)).groupBy(F.col("conv_id").alias("first_conv")).agg(*columns)
        wide = stored(active.join(part, "first_conv", "left"), "block")
        prefixes = stored(_prefixes(wide, start), "prefixes")
        blocks.append((start, prefixes))
        start += COLUMNS
        longer = prefixes.where((F.col("level") == COLUMNS) & (F.col("longest") > start))
        chains.append(longer.where("n_different = 1").select("conv_id", "n_convs", F.lit(start).alias("start"), "longest"))
        keys = ["base", *[f"t{i}" for i in range(1, COLUMNS + 1)]]
        shared = longer.where("n_different > 1").select(*keys, F.col("conv_id").alias("next_base"))
        active = stored(wide.where(F.col("length") > start).join(shared, keys).select("first_conv", "copies", "length", F.col("next_base").alias("base")), "active")

    alone = chains[0]
    for more in chains[1:]:
        alone = alone.unionByName(more)
    rest = Window.partitionBy("conv_id").orderBy(F.desc("place"))
    chain = stored(steps.join(alone, "conv_id").where("place > start").select(
        "conv_id", F.col("place").cast("long").alias("depth"), F.col("conv_id").alias("parent_conv_id"), "n_convs",
        (F.col("place") < F.col("longest")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.sum("turn.words").over(rest)).alias("saved_tokens"),
        F.when(F.col("place") == F.col("longest"), F.col("conv_id")).alias("ends_as"), "start"), "chains")

    nodes, hanging = chain.select(NODE_COLUMNS), None
    for start, prefixes in reversed(blocks):
        below = chain.where(F.col("depth") == start + COLUMNS + 1).where(F.col("start") == start + COLUMNS).select(
            "conv_id", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")
        summed = stored(_with_subtrees(prefixes, below if hanging is None else below.unionByName(hanging)), "subtrees")
        hanging = summed.where("NOT own").select(F.col("base").alias("conv_id"), "n_children", "n_leaves", "saved_tokens")
        parents = prefixes.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("_parent"))
        block = summed.where("own").join(parents, "parent_path", "left")
        nodes = nodes.unionByName(block.withColumn("parent_conv_id", F.when(F.col("level") == 1, F.col("base")).otherwise(F.col("_parent"))).select(NODE_COLUMNS))
    return nodes, same.select("conv_id", F.col("first_conv").alias("ends_as"))
