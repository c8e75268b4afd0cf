"""The trie of all conversations' beginnings, and what sharing them saves.

Conversations that begin with the same turns share their nodes, so a prefix is
computed once however many continue it. Nodes are found by running hashes of the
turns. Sums over subtrees come from an Euler tour: every node has an arc that
enters it and one that leaves it, each arc points at the one that follows, and
the list of all arcs is ranked by contraction: arcs that no neighbour needs are
taken out round by round, and put back in reverse once the few that are left are
in order. A subtree is then a stretch of the tour, and its sums are differences
of running totals at both ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.llm.running import running_totals
from pinwheel.session import materialize, work_folder
from pinwheel.sources.tables import read_table

#: A list of this many arcs is put in order by one task; longer ones are contracted first.
SHORT_LIST = 1 << 15
#: Children of one node that are joined with it at once.
BLOCK = 1 << 12

_KEY = ["key_1", "key_2"]


def in_turn_order(turns: DataFrame, spark: SparkSession) -> DataFrame:
    """conv_id, turn, role and text of all turns, numbered from 1 in each conversation.

    The order is by `turn`, NULL first, then by role and text. A NULL role or
    text is empty. Turns without a conv_id are left out.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").alias("place"), *text, F.lit(1).cast("long").alias("one"))
    counted = running_totals(rows, spark, ["conv_id"], [F.asc_nulls_first("place"), "role", "text"], ["one"])
    return counted.select("conv_id", F.col("total_one").alias("turn"), "role", "text")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each key, joined by commas; rows are sorted by key and place."""
    key, digest, out = None, None, []
    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "ids"))):
            if key == (a, b):
                digest.update(b"," + ids.encode())
            else:
                if key is not None:
                    out.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(ids.encode())
        if len(out) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=[*_KEY, "ends_sha256"])
            out = []
    if key is not None:
        out.append((*key, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=[*_KEY, "ends_sha256"])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The conv_ids of each key joined by commas, one text for each run within a batch."""
    for batch in batches:
        if batch.num_rows:
            keys = np.stack([batch.column(c).to_numpy() for c in _KEY], axis=1)
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            ids = batch.column("conv_id").to_numpy()
            texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(first, np.append(first[1:], len(ids)))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(first)) for c in (*_KEY, "conv_id")), pa.array(texts)], names=[*_KEY, "conv_id", "ids"])


def _ends(last: DataFrame) -> DataFrame:
    """Per node at which conversations end, the digest of their ids. Ids of a busy node are joined in many tasks."""
    pieces = last.repartitionByRange(*_KEY, "conv_id").sortWithinPartitions(*_KEY, "conv_id").mapInArrow(_joined_ids, "key_1 long, key_2 long, conv_id long, ids string")
    return pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id").mapInArrow(_digests, "key_1 long, key_2 long, ends_sha256 string")


def _nodes(turns: DataFrame, conversations: DataFrame, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """All nodes, and the node at which each conversation ends."""
    own = [F.xxhash64(F.lit(i), "turn", "role", "text").alias(f"own_{i}") for i in (1, 2)]
    hashed = turns.select("conv_id", "turn", F.length("text").cast("long").alias("length"), *own)
    keyed = running_totals(hashed, spark, ["conv_id"], ["turn"], ["own_1", "own_2"], way="xor")
    before = [F.col(f"total_own_{i}").bitwiseXOR(F.col(f"own_{i}")).alias(f"before_{i}") for i in (1, 2)]
    keyed = materialize(keyed.select("conv_id", F.col("turn").alias("depth"), "length", F.col("total_own_1").alias("key_1"), F.col("total_own_2").alias("key_2"), *before), spark, "prefixes")

    inner = keyed.groupBy(*_KEY).agg(*(F.first(c).alias(c) for c in ("depth", "length", "before_1", "before_2")), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    zero = F.lit(0).cast("long")
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(zero.alias("key_1"), zero.alias("key_2"), zero.alias("depth"), zero.alias("length"), F.lit(None).cast("long").alias("before_1"), F.lit(None).cast("long").alias("before_2"), "conv_id", "n_convs")
    nodes = inner.unionByName(root).withColumn("node", F.monotonically_increasing_id())

    longest = keyed.groupBy("conv_id").agg(F.max_by(F.struct(*_KEY), "depth").alias("last"))
    last = conversations.join(longest, "conv_id", "left").select("conv_id", *(F.coalesce(f"last.{c}", zero).alias(c) for c in _KEY))
    return materialize(nodes, spark, "nodes"), last


def _with_parents(nodes: DataFrame, spark: SparkSession) -> DataFrame:
    """Every node with its number of children, its parent, and its place among that one's children.

    A node with many children is joined with them in blocks.
    """
    below = nodes.where("before_1 is not null").select("node", "before_1", "before_2", "conv_id", F.lit(1).cast("long").alias("one"))
    placed = running_totals(below, spark, ["before_1", "before_2"], ["conv_id"], ["one"])
    placed = materialize(placed.select("node", "before_1", "before_2", F.col("total_one").alias("place")), spark, "places")
    sizes = placed.groupBy(F.col("before_1").alias("key_1"), F.col("before_2").alias("key_2")).agg(F.max("place").alias("n_children"))
    counted = nodes.join(sizes, _KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    counted = materialize(counted, spark, "counted")

    parents = counted.where("n_children > 0").select(F.col("key_1").alias("before_1"), F.col("key_2").alias("before_2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.explode(F.expr(f"sequence(0, (n_children - 1) div {BLOCK})")).alias("block"))
    children = placed.withColumn("block", F.expr(f"(place - 1) div {BLOCK}")).join(parents, ["before_1", "before_2", "block"]).select("node", "parent", "parent_conv_id", "place")
    return materialize(counted.drop("before_1", "before_2").join(children, "node", "left"), spark, "tree")


def _tour(tree: DataFrame) -> DataFrame:
    """The arcs `arc` (2 * node enters, 2 * node + 1 leaves) with the one that follows; the last has none."""
    first = tree.where("place = 1").select(F.col("parent").alias("node"), F.col("node").alias("first"))
    after = tree.where("place > 1").select("parent", (F.col("place") - 1).alias("place"), F.col("node").alias("after"))
    linked = tree.select("node", "parent", "place").join(first, "node", "left").join(after, ["parent", "place"], "left")
    enters = F.struct(F.expr("2 * node").alias("arc"), F.expr("coalesce(2 * first, 2 * node + 1)").alias("next"))
    leaves = F.struct(F.expr("2 * node + 1").alias("arc"), F.expr("coalesce(2 * after, 2 * parent + 1)").alias("next"))
    return linked.select(F.inline(F.array(enters, leaves)))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distance of each element to the list's end, by doubling."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    arcs, last = table["arc"].to_numpy(), table["next"].is_null().to_numpy()
    end, order = len(arcs), np.argsort(arcs)
    following = pc.fill_null(table["next"], int(arcs[0])).to_numpy()
    to = np.append(np.where(last, end, order[np.searchsorted(arcs, following, sorter=order)]), end)
    steps = np.append(table["steps"].to_numpy(), 0)
    while (to != end).any():
        steps, to = steps + steps[to], to[to]
    yield pa.RecordBatch.from_arrays([pa.array(arcs), pa.array(steps[:-1])], names=["arc", "to_end"])


def rank_list(links: DataFrame, spark: SparkSession, short: int = SHORT_LIST) -> DataFrame:
    """How many steps each `arc` is from the end of the list that `next` forms; the last one, whose `next` is NULL, is 1 from it.

    Of two neighbours at most one is taken out in a round, by the toss of a hash,
    so a round takes out a quarter of the list and all rounds together read a few
    times its length.
    """
    now = materialize(links.select("arc", "next", F.lit(1).cast("long").alias("steps")), spark, "list")
    taken, turn = [], 0
    while now.count() > short:
        heads = [F.pmod(F.xxhash64(F.lit(turn), c), F.lit(2)) == 0 for c in ("arc", "next")]
        marked = materialize(now.withColumn("out", F.col("next").isNotNull() & heads[0] & ~heads[1]), spark, "marked")
        out = marked.where("out").drop("out")
        skipped = out.select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("steps").alias("more"))
        rest = marked.where("not out").join(skipped, "next", "left")
        now = materialize(rest.select("arc", F.expr("if(more is null, next, then)").alias("next"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), spark, "list")
        taken.append(out)
        turn += 1
    base = work_folder(spark, "ranks")
    now.repartition(1).mapInArrow(_walk, "arc long, to_end long").write.parquet(f"{base}/turn={turn}")
    for turn, out in reversed(list(enumerate(taken))):
        known = spark.read.parquet(base).select(F.col("arc").alias("next"), "to_end")
        out.join(known, "next").select("arc", (F.col("to_end") + F.col("steps")).alias("to_end")).write.parquet(f"{base}/turn={turn}")
    return spark.read.parquet(base).select("arc", "to_end")


def prefix_trie(turns: DataFrame, spark: SparkSession, conversations: DataFrame | None = None, short: int = SHORT_LIST) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    A node is named by its smallest `conv_id` and its `depth` in turns; the root
    has depth 0. `parent_conv_id` names its parent (root: NULL), `n_convs` counts
    the conversations that begin so, `n_children` the nodes right below and
    `n_leaves` the childless ones in its subtree, itself included.
    `saved_tokens` is what sharing saves in its subtree: each node's last text,
    in characters, for every conversation but one. `ends_sha256` is the SHA-256
    of the conv_ids that end here, ascending and joined by commas.

    Turns are ordered as `in_turn_order` does, whose rules for NULL apply;
    repeated rows are turns of their own. `conversations` may name conv_ids
    without turns, which end at the root. Without any conversation the result is
    empty. Other columns are ignored. Two beginnings are taken as the same if
    128 bits of hash agree.
    """
    turns = materialize(in_turn_order(turns, spark), spark, "turns")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    ids = materialize(ids.distinct(), spark, "conversations")
    nodes, last = _nodes(turns, ids, spark)
    tree = _with_parents(nodes, spark)

    ranks = rank_list(_tour(tree), spark, short)
    values = {"leaf": "n_children = 0", "saved": "(n_convs - 1) * length"}
    arcs = ranks.withColumn("node", F.expr("shiftright(arc, 1)")).join(tree.select("node", *(F.expr(f"cast({sql} as long)").alias(c) for c, sql in values.items())), "node")
    enters = F.expr("arc % 2 = 0")
    arcs = arcs.select("node", enters.alias("enters"), (-F.col("to_end")).alias("position"), *(F.when(enters, F.col(c)).otherwise(0).alias(c) for c in values))
    toured = running_totals(arcs, spark, [], ["position"], list(values))
    below = toured.groupBy("node").agg(*(F.sum(F.expr(f"if(enters, {c} - total_{c}, total_{c})")).alias(f"all_{c}") for c in values))

    found = tree.join(below, "node").join(_ends(last), _KEY, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("all_leaf").alias("n_leaves"), F.col("all_saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )


def conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """The trie of all conversations as they stand."""
    return prefix_trie(read_table(spark, tables, "conversations"), spark)
