"""Trie of conversations that begin with the same turns.

A node stands for one sequence of first turns, its members are the conversations
that begin so, and it is named after its depth and its smallest member.  The names
come from cutting at half depth: with the prefixes of every 2s-th depth named, the
next s turns of each conversation name the prefixes half-way between, which splits
every trie of height 2s into an upper trie and a forest of lower ones.  All tries of
one height are cut in the same job, so the jobs grow with the logarithm of the
longest conversation.

Totals over subtrees go the other way.  Once the tries of height s have theirs, each
root of a lower forest is grafted on: its total is added to its ancestors in the
upper trie, which are the path of its smallest member.

Cases: turns are ordered by turn number, NULL first, then by role and text; a NULL
role or text is an empty one; rows without a conversation id belong to no
conversation; repeated rows are repeated turns; an empty table gives no node;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.operators.ranks import exclusive_prefix_sums
from arenalytics.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_LIST_BYTES = 2**20  # of ids that are joined before they move
NO_ENDS = sha256(b"").hexdigest()


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (place in the conversation, from 0), ``role`` and ``text`` of every turn."""
    text = {name: F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")}
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *text.values(), F.lit(1).alias("one"))
    order = [("turn", True), ("role", True), ("text", True)]
    return exclusive_prefix_sums(rows, order, ["one"], ["conv_id"]).select(
        "conv_id", F.col("_before_one").alias("at"), "role", "text"
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _named_prefixes(turns: DataFrame, members: DataFrame, longest: int) -> DataFrame:
    """``conv_id``, ``depth`` and ``node`` (smallest conversation with the same first
    ``depth`` turns) for every prefix of every conversation."""
    blocks = {1: turns.select("conv_id", F.col("at").alias("block"), "name")}
    size = 1
    while 2 * size <= longest:
        odd = F.col("block") % 2 == 1
        halves = [F.max(F.when(half, F.col("name"))) for half in (~odd, odd)]
        pairs = blocks[size].groupBy("conv_id", F.floor(F.col("block") / 2).alias("block"))
        # A block without its second half ends here: concat gives NULL.
        joined = pairs.agg(_digest(F.concat(*halves)).alias("name")).where("name IS NOT NULL")
        size *= 2
        blocks[size] = materialize(joined)
    root = members.agg(F.min("conv_id")).first()[0]
    found = [members.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(root).alias("node"))]
    while size:
        named = found[0]
        for more in found[1:]:
            named = named.union(more)
        # The second half of a trie's turns lies below the cut and is named by later jobs.
        upper = blocks[size].where("block % 2 = 0").withColumn("depth", F.col("block") * size)
        upper = upper.join(named, ["conv_id", "depth"]).select("conv_id", "depth", F.col("node").alias("above"), "name")
        key = ["depth", "above", "name"]
        upper = materialize(upper)
        cuts = upper.groupBy(*key).agg(F.min("conv_id").alias("node"))
        found.append(materialize(upper.join(cuts, key).select("conv_id", F.col("depth") + size, "node")))
        size //= 2
    named = found[0]
    for more in found[1:]:
        named = named.union(more)
    return named


def _grafted(totals: DataFrame, paths: DataFrame, longest: int) -> DataFrame:
    """``leaves`` and ``saved`` of each node summed over its subtree."""
    size = 1
    while size <= longest:
        roots = totals.where(F.col("depth") % (2 * size) == size)
        roots = roots.select(F.col("node").alias("conv_id"), (F.col("depth") / size - 1).cast("long").alias("block"), "leaves", "saved")
        above = paths.select("conv_id", F.floor(F.col("depth") / size).alias("block"), "depth", "node")
        grafts = above.join(roots, ["conv_id", "block"]).select("depth", "node", "leaves", "saved")
        summed = totals.union(grafts).groupBy("depth", "node")
        totals = materialize(summed.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
        size *= 2
    return totals


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of each run of rows with the same node into one text."""
    key, ids, size = None, [], 0

    def joined() -> pa.RecordBatch:
        columns = [[key[0]], [key[1]], [ids[0]], [",".join(map(str, ids))]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["depth", "node", "first", "ids"])

    for batch in batches:
        for depth, node, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if ids and (key != (depth, node) or size > MAX_LIST_BYTES):
                yield joined()
                ids, size = [], 0
            key = depth, node
            ids.append(conv_id)
            size += 20
    if ids:
        yield joined()


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined lists of each node, which arrive in order."""
    key, state = None, None
    for batch in batches:
        done = []
        for depth, node, ids in zip(*(batch.column(name).to_pylist() for name in ("depth", "node", "ids"))):
            if key == (depth, node):
                state.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, state.hexdigest()))
            key, state = (depth, node), sha256(ids.encode())
        yield _digest_batch(done)
    if key:
        yield _digest_batch([(*key, state.hexdigest())])


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=["depth", "node", "ends_sha256"])


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie.

    ``turns`` is as ``numbered_turns`` returns it.  ``members`` (``conv_id``) names all
    conversations, so that those without turns count too; by default there are none.

    Returns ``conv_id`` (smallest member) and ``depth``, which name the node,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` of its subtree,
    ``saved_tokens`` (words that storing its subtree once saves) and ``ends_sha256``
    (digest of the ids of the conversations that end there).
    """
    name = _digest(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))
    turns = materialize(
        turns.select(F.col("conv_id").cast("long"), F.col("at").cast("long"), name.alias("name"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    )
    ids = turns.select("conv_id")
    if members is not None:
        ids = ids.union(members.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    members = materialize(ids.distinct())
    longest = (turns.agg(F.max("at")).first()[0] or 0) + 1
    paths = materialize(_named_prefixes(turns, members, longest))

    own = paths.where("conv_id = node")
    parents = paths.select("conv_id", F.col("depth") + 1, F.col("node").alias("parent")).toDF("conv_id", "depth", "parent")
    words = turns.select("conv_id", F.col("at") + 1, "words").toDF("conv_id", "depth", "words")
    sizes = paths.groupBy("depth", "node").agg(F.count("conv_id").alias("n_convs"))
    nodes = own.join(parents, ["conv_id", "depth"], "left").join(words, ["conv_id", "depth"], "left").drop("conv_id")
    nodes = materialize(nodes.join(sizes, ["depth", "node"]))
    children = nodes.where("depth > 0").groupBy(F.col("depth") - 1, "parent").agg(F.count("node")).toDF("depth", "node", "n_children")
    nodes = materialize(nodes.join(children, ["depth", "node"], "left").fillna(0, ["n_children", "words"]))
    totals = nodes.select(
        "depth", "node", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    totals = _grafted(totals, paths, longest)

    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("end.depth", "end.node", "conv_id")
    order = ["depth", "node", "conv_id"]
    lists = ends.repartitionByRange(*order).sortWithinPartitions(*order)
    lists = lists.mapInArrow(_id_lists, "depth long, node long, first long, ids string")
    lists = lists.repartition("depth", "node").sortWithinPartitions("depth", "node", "first")
    digests = lists.mapInArrow(_list_digests, "depth long, node long, ends_sha256 string")

    whole = nodes.join(totals, ["depth", "node"]).join(digests, ["depth", "node"], "left")
    return whole.select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
