"""The trie of conversation prefixes, peeled from the deepest turns up.

A node is a distinct sequence of first turns. Equal conversations are merged first,
so copies count as one. The rest are sorted by their turns and dealt in ranges. Each
task peels its range: the deepest sequence loses its last turn and becomes one with
those that now equal it, while sums of the subtree are carried along. A node is done
once no later row starts with it. Only nodes on the edge of a range can go on in the
next one. These are dealt again to fewer tasks, and at last to one.

So the number of jobs depends on neither the length of conversations nor on how many
share a prefix, and a task holds no more than one conversation's turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import saved

ID_BLOCK = 1_000  #: ids written into one piece of text before a group's pieces are hashed in order
TURN = 16  #: bytes that stand for one turn in a path
RANGES_MERGED = 16  #: ranges whose edges one task peels in the next round
_SUMS = ["conv_id", "n_convs", "n_children", "n_leaves", "repeated_bytes"]
_PEELED = pa.schema([("open", pa.bool_()), ("path", pa.binary()), ("sizes", pa.list_(pa.int64())), ("node", pa.binary()),
                     ("parent", pa.binary()), ("depth", pa.int64()), *((c, pa.int64()) for c in _SUMS),
                     ("ends_sha256", pa.string())])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation, ``path`` (16 bytes of a hash for each turn, in order) and ``sizes`` (of their texts)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        "turn", F.left(content, F.lit(2 * TURN)).alias("hash"), F.octet_length(text).cast("long").alias("bytes")).alias("row"))
    paths = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row"), _order).alias("rows"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = paths.join(ids, "conv_id", "full")
    return paths.where("conv_id is not null").select(
        "conv_id", F.unhex(F.coalesce(F.array_join("rows.hash", ""), F.lit(""))).alias("path"),
        F.coalesce("rows.bytes", F.array().cast("array<long>")).alias("sizes"))


def _order(a, b):
    """By turn, null first; rows that share a turn by their content's hash, so that the order is fixed."""
    def compare(x, y, otherwise):
        return F.when(x.eqNullSafe(y), otherwise).when(x.isNull() | (x < y), -1).otherwise(1)
    return compare(a["turn"], b["turn"], compare(a["hash"], b["hash"], F.lit(0)))


def joined_ids_digest(members: DataFrame) -> DataFrame:
    """Per ``sequence``, the SHA-256 of its ``conv_id`` in ascending order, joined by commas.

    Ids become pieces of text first. The pieces of a sequence pass through one task in
    order, but none of them has to stay in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for sequence, piece in zip(batch.column("sequence").to_pylist(), batch.column("piece").to_pylist()):
                if sequence == current:
                    digest.update(b"," + piece.encode())
                    continue
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = sequence, hashlib.sha256(piece.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], ["sequence", "ends_sha256"])
        if digest:
            yield pa.record_batch([pa.array([current]), pa.array([digest.hexdigest()])], ["sequence", "ends_sha256"])

    pieces = members.groupBy("sequence", (F.col("conv_id") - F.pmod("conv_id", F.lit(ID_BLOCK))).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("piece"))
    return (pieces.repartition("sequence").sortWithinPartitions("sequence", "block").select("sequence", "piece")
            .mapInArrow(run, "sequence string, ends_sha256 string"))


def _same_turns(one: bytes, other: bytes) -> int:
    """How many first turns two paths share."""
    most = min(len(one), len(other))
    if one[:most] == other[:most]:
        return most // TURN
    return next(i for i in range(0, most, TURN) if one[i:i + TURN] != other[i:i + TURN]) // TURN


class _Node:
    __slots__ = ("name", "edge", "conv_id", "n_convs", "n_children", "n_leaves", "repeated_bytes", "ends")

    def __init__(self, name: bytes, edge: bool):
        self.name, self.edge, self.conv_id, self.ends = name, edge, None, None
        self.n_convs = self.n_children = self.n_leaves = self.repeated_bytes = 0

    def add(self, conv_id: int, n_convs: int, n_children: int, n_leaves: int, repeated_bytes: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.repeated_bytes += repeated_bytes


def _peel(whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns a sorted range of sequences into nodes; ``whole`` says that there is no other range.

    Nodes that may go on in another range come out as ``open`` sequences, with the sums of
    those below them that are done.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, sizes, nodes, done = b"", [], [], []

        def strip(edge: bool) -> None:
            """Take the last turn off the current sequence."""
            node, depth = nodes.pop(), len(nodes)
            if edge or node.edge:
                if node.n_convs:
                    done.append((True, path[:depth * TURN], sizes[:depth], None, None, depth, node.conv_id, node.n_convs,
                                 node.n_children, node.n_leaves, node.repeated_bytes, node.ends))
                return
            leaves = max(node.n_leaves, 1)
            repeated = node.repeated_bytes + (node.n_convs - 1) * (sizes[depth - 1] if depth else 0)
            done.append((False, None, None, node.name, nodes[-1].name if nodes else None, depth, node.conv_id, node.n_convs,
                         node.n_children, leaves, repeated, node.ends))
            if nodes:
                nodes[-1].add(node.conv_id, node.n_convs, 1, leaves, repeated)

        def flushed() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), _PEELED)], schema=_PEELED)
            done.clear()
            return batch

        for batch in batches:
            for new, new_sizes, ends, *sums in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "ends_sha256", *_SUMS))):
                first = not nodes
                if first:
                    nodes.append(_Node(b"", not whole))
                same = _same_turns(path, new)
                while len(nodes) > same + 1:
                    strip(False)
                path, sizes = new, new_sizes
                for at in range(same * TURN, len(path), TURN):
                    name = hashlib.blake2b(nodes[-1].name + path[at:at + TURN], digest_size=TURN).digest()
                    nodes.append(_Node(name, first and not whole))
                nodes[-1].add(*sums)
                nodes[-1].ends = ends or nodes[-1].ends
                if len(done) > 10_000:
                    yield flushed()
        while nodes:
            strip(not whole)
        if done:
            yield flushed()
    return run


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns that some conversation has.

    Reads ``conv_id, turn, role, text`` of ``turns``; other columns don't matter. Turns are
    ordered by ``turn``, null first, and rows that share one by a hash of their content;
    each row is a turn, repeated ones too. A null role or text counts as empty.
    Conversations without turns can be named in ``conversations`` (``conv_id``). Rows
    without a ``conv_id`` belong to no conversation and are left out.

    Returns ``conv_id`` (the smallest one below the node, which names the node together
    with ``depth``), ``depth`` (0 for the root, which has no turn), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``repeated_bytes`` (UTF-8 bytes of text
    that the subtree's conversations would repeat if each stood alone) and
    ``ends_sha256``, a digest of the ids that end at the node. No conversations give no rows.
    """
    spark = turns.sparkSession
    paths = saved(conversation_paths(turns, conversations).withColumn("sequence", F.sha2("path", 256)), "paths")
    none = F.lit(0).cast("long")
    alike = paths.groupBy("sequence").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"),
                                          F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    still = saved(alike.join(joined_ids_digest(paths.select("sequence", "conv_id")), "sequence").select(
        "path", "sizes", "ends_sha256", "conv_id", "n_convs", *(none.alias(c) for c in _SUMS[2:])), "sequences")

    ranges, rounds = int(spark.conf.get("spark.sql.shuffle.partitions")), []
    schema = ("open boolean, path binary, sizes array<long>, node binary, parent binary, depth long, "
              + ", ".join(f"{c} long" for c in _SUMS) + ", ends_sha256 string")
    while not rounds or ranges:
        ranges = ranges // RANGES_MERGED if rounds else ranges
        dealt = still.repartitionByRange(ranges, "path") if ranges else still.coalesce(1)
        rounds.append(saved(dealt.sortWithinPartitions("path").mapInArrow(_peel(not ranges), schema), "nodes"))
        still = rounds[-1].where("open")

    nodes = reduce(DataFrame.unionAll, rounds).where("not open")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "repeated_bytes",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
