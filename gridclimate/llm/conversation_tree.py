"""The tree of shared beginnings of conversations, found by hashing blocks of turns.

Conversations that begin alike can share their computed prefix. Each one is
cut into blocks of a few turns. Conversations are grouped by the digest of
everything up to the end of each block. Where all conversations that go on
from a block go on with the same next one, its turns are nodes as they stand.
Only where next blocks differ are their single turns compared, one row for
each different block and not for each conversation.

A node belongs to the smallest conversation that begins with it. The nodes of
one conversation then form a chain downwards, and whole chains hang on each
other. Sums over subtrees are made on chains first, twice as far up in each
step, and then along each chain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridclimate.session import store_and_reload

BLOCK_TURNS = 4
WORD = r"[^\x20\x09-\x0D]+"
CHUNK_IDS = 10_000
NO_IDS = hashlib.sha256(b"").hexdigest()


def _key(x: str, y: str):
    return F.struct(F.col(x).alias("x"), F.col(y).alias("y"))


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, before, key, words, last) for each turn: digests of the turns before it and up to it."""
    hashed = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("a"),
        F.xxhash64(F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))).alias("b"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    placed = placed.withColumns({"a": F.xxhash64("depth", "a", "b"), "b": F.xxhash64("b", "a", "depth")})
    along = Window.partitionBy("conv_id").orderBy("depth")
    placed = placed.withColumns(
        {
            "x": F.bit_xor("a").over(along.rowsBetween(Window.unboundedPreceding, 0)),
            "y": F.bit_xor("b").over(along.rowsBetween(Window.unboundedPreceding, 0)),
            "last": F.lead("depth").over(along).isNull(),
        }
    )
    before = F.struct(F.col("x").bitwiseXOR(F.col("a")).alias("x"), F.col("y").bitwiseXOR(F.col("b")).alias("y"))
    return placed.select("conv_id", "depth", before.alias("before"), _key("x", "y").alias("key"), "words", "last")


def _nodes(turns: DataFrame, block_turns: int) -> DataFrame:
    """(key, before, depth, words, n_convs, conv_id) for every distinct beginning of at least one turn."""
    number = F.floor((F.col("depth") - 1) / block_turns)
    own = turns.groupBy("conv_id", number.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "before", "key", "words"))).alias("turns")
    )
    blocks = (
        own.withColumns({"end": F.element_at("turns", -1)["key"], "before": F.col("turns")[0]["before"]})
        .groupBy("end")
        .agg(
            F.count("*").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.first("before").alias("before"),
            F.first("turns").alias("turns"),
        )
    )
    blocks = store_and_reload(blocks, turns.sparkSession, "conversation-blocks")
    alone = blocks.groupBy("before").agg(F.count("*").alias("n"), F.first("end").alias("end")).where("n = 1").select("end")
    columns = ["n_convs", "conv_id", F.inline("turns")]
    same = blocks.join(alone, "end", "left_semi").select(*columns)
    apart = blocks.join(alone, "end", "left_anti").select(*columns)
    refined = apart.groupBy("key").agg(
        F.first("before").alias("before"),
        F.first("depth").alias("depth"),
        F.first("words").alias("words"),
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
    )
    return refined.unionByName(same)


def _digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): SHA-256 of the ascending, comma-joined conv_ids of each key.

    The ids of one key may be many. They are sorted and joined in parts by
    several tasks, and only these parts are read in order by one.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list = []
            for x, y, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if not rows or rows[-1][:2] != (x, y) or len(rows[-1][2]) >= CHUNK_IDS:
                    rows.append((x, y, []))
                rows[-1][2].append(conv_id)
            if rows:
                x, y, ids = zip(*rows)
                first = [own[0] for own in ids]
                yield pa.RecordBatch.from_pydict({"x": x, "y": y, "first": first, "ids": [",".join(map(str, own)) for own in ids]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for x, y, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (x, y) == key:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((*key, state.hexdigest()))
                key, state = (x, y), hashlib.sha256(ids.encode())
            if done:
                yield _digest_rows(done)
        if state:
            yield _digest_rows([(*key, state.hexdigest())])

    ranged = ends.select("x", "y", "conv_id").repartitionByRange("x", "y", "conv_id").sortWithinPartitions("x", "y", "conv_id")
    parts = ranged.mapInArrow(join, "x long, y long, first long, ids string")
    whole = parts.repartition("x", "y").sortWithinPartitions("x", "y", "first")
    return whole.mapInArrow(digest, "x long, y long, ends_sha256 string").select(_key("x", "y").alias("key"), "ends_sha256")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    x, y, found = zip(*rows)
    return pa.RecordBatch.from_pydict({"x": pa.array(x, pa.int64()), "y": pa.array(y, pa.int64()), "ends_sha256": found})


def _subtree_sums(chains: DataFrame) -> DataFrame:
    """Add to ``saved`` and ``leaves`` of each chain those of all chains below it; ``up`` is the chain it hangs on."""
    while True:
        below = chains.where("up is not null").groupBy(F.col("up").alias("conv_id")).agg(F.sum("saved").alias("s"), F.sum("leaves").alias("l"))
        higher = chains.where("up is not null").select(F.col("conv_id").alias("up"), F.col("up").alias("next"))
        chains = store_and_reload(
            chains.join(below, "conv_id", "left")
            .join(higher, "up", "left")
            .select(
                "conv_id",
                F.col("next").alias("up"),
                (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved"),
                (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"),
            ),
            chains.sparkSession,
            "conversation-chains",
        )
        if chains.where("up is not null").isEmpty():
            return chains


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one (depth 0) included.

    ``turns`` has the columns conv_id, turn, role and text. Turns are ordered
    by ``turn``, null first; repeated numbers follow each other in an order
    that depends on their content alone. A null role or text counts as empty,
    and turns without conv_id are left out. ``conversations`` may list all
    conv_ids, so that those without any turn count too. An empty table gives
    an empty result; other columns are ignored.

    Columns: conv_id (smallest conversation that begins so), depth,
    parent_conv_id (conv_id one turn earlier), n_convs, n_children, n_leaves
    (beginnings in the subtree that nothing continues), saved_tokens (words
    that need not be computed again in the subtree: each last turn counts for
    all conversations but one) and ends_sha256 (digest of the conversations
    that end there).
    """
    spark = turns.sparkSession
    steps = store_and_reload(prefixes(turns), spark, "conversation-prefixes")
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id"))
    ids = store_and_reload(ids.distinct(), spark, "conversation-ids")
    first, count = ids.agg(F.min("conv_id"), F.count("*")).first()
    nowhere = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    root = spark.range(1 if count else 0).select(
        nowhere.alias("key"),
        F.lit(None).cast("struct<x:long,y:long>").alias("before"),
        F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"),
        F.lit(count).cast("long").alias("n_convs"),
        F.lit(first).cast("long").alias("conv_id"),
    )
    nodes = store_and_reload(_nodes(steps, block_turns).unionByName(root), spark, "conversation-nodes")

    saved = (F.col("n_convs") - 1) * F.col("words")
    chains = nodes.groupBy("conv_id").agg(
        F.min_by("before", "depth").alias("before"), F.max("depth").alias("bottom"), F.sum(saved).alias("saved")
    )
    # Most chains hang on the root, which needs no join.
    at_root = F.col("before") == nowhere
    hung = chains.where(~at_root).join(
        nodes.select(F.col("key").alias("before"), F.col("conv_id").alias("up"), F.col("depth").alias("up_depth")), "before"
    )
    chains = store_and_reload(
        hung.unionByName(
            chains.where(at_root | F.col("before").isNull()).withColumns(
                {
                    "up": F.when(at_root, F.lit(first)).cast("long"),
                    "up_depth": F.when(at_root, F.lit(0)).cast("long"),
                }
            )
        ).drop("before"),
        spark,
        "conversation-chains",
    )
    branches = chains.where("up is not null").groupBy(F.col("up").alias("conv_id"), F.col("up_depth").alias("depth"))
    goes_on = branches.agg(F.lit(0).alias("leaf")).withColumnRenamed("depth", "bottom")
    own = chains.join(goes_on, ["conv_id", "bottom"], "left").select(
        "conv_id", "up", "saved", F.coalesce("leaf", F.lit(1)).cast("long").alias("leaves")
    )
    sums = _subtree_sums(own).select("conv_id", F.col("saved").alias("below_saved"), F.col("leaves").alias("below_leaves"))
    hanging = (
        chains.where("up is not null")
        .join(sums, "conv_id")
        .groupBy(F.col("up").alias("conv_id"), F.col("up_depth").alias("depth"))
        .agg(F.count("*").alias("branches"), F.sum("below_saved").alias("below_saved"), F.sum("below_leaves").alias("below_leaves"))
    )
    tops = chains.where("up is not null").select("conv_id", (F.col("up_depth") + 1).alias("depth"), "up")

    ends = steps.where("last").select("conv_id", "key.x", "key.y").unionByName(
        ids.join(steps.select("conv_id"), "conv_id", "left_anti").select("conv_id", F.lit(0).alias("x"), F.lit(0).alias("y"))
    )
    down = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    goes_down = F.lag("depth").over(Window.partitionBy("conv_id").orderBy(F.col("depth").desc())).isNotNull().cast("long")
    branching = F.coalesce("branches", F.lit(0))
    leaf = F.when((branching == 0) & (goes_down == 0), 1).otherwise(0)
    return (
        nodes.join(_digests(ends), "key", "left")
        .join(hanging, ["conv_id", "depth"], "left")
        .join(tops, ["conv_id", "depth"], "left")
        .withColumns({"n_children": branching + goes_down, "leaf": leaf})
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.coalesce("up", "conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            F.sum(F.col("leaf") + F.coalesce("below_leaves", F.lit(0))).over(down).alias("n_leaves"),
            F.sum(saved + F.coalesce("below_saved", F.lit(0))).over(down).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
        )
    )
