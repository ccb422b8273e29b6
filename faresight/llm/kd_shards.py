"""Shards of nearly equal bytes from a k-d tree over document metadata.

The root holds all documents.  A node that stands for several shards is split
along its widest dimension at the weighted median (or third) of its bytes, until
every leaf is one shard.  The dimensions are the text's size, its language and a
hash of the text, so equal texts lie at one point and stay together unless they
outweigh a shard's tolerance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm.joins import lookup
from faresight.session import materialize

DIMENSIONS = 3  # size, language, text hash
CUTS = 128  # candidate cuts per round; two rounds place a cut within 1/16,000 of a node's rows
TOLERANCE = 0.005  # of a shard: a larger group of equal texts may be divided
SLOT_ROWS = 100_000


def _hash(bits: int, *columns: Column) -> Column:
    """A hash of the columns of so many bits."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - bits)


def metadata(docs: DataFrame) -> DataFrame:
    """row (the document), size, text_crc32, ``places`` and a ``draw`` that tells copies apart.

    The size is the text's UTF-8 bytes plus 8; a null text has none.  Places are
    the positions along each dimension, of 52 bits, so that quantiles are exact:
    the upper 18 are the value, the lower 34 a hash of the text, which orders
    texts of the same value.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("bigint") + 8
    values = [F.floor(F.log2(size.cast("double")) * (1 << 13)), _hash(18, F.lit(1), F.col("lang")), _hash(18, F.lit(2), text)]
    within = _hash(34, F.lit(4), text)
    return docs.select(
        F.struct("*").alias("row"), size.alias("size"), F.crc32(text).alias("text_crc32"),
        F.array(*[F.shiftleft(v.cast("bigint"), 34) + within for v in values]).alias("places"),
        (_hash(53, F.lit(3), F.col("doc_id")) / F.lit(float(1 << 53))).alias("draw"))


@dataclass
class Node:
    """``shards`` leaves from ``first`` on; once split, a cut along ``dimension`` and two children."""

    first: int
    shards: int
    dimension: int = 0
    cut: int = 0
    part: float = 0.0  # share of the texts exactly at the cut that go left
    children: tuple[Node, Node] | None = None

    def place(self) -> Column:
        """First shard of the leaf or unsplit node where a row lies."""
        if not self.children:
            return F.lit(self.first)
        at = F.col("places")[self.dimension]
        left = (at < self.cut) | ((at == self.cut) & (F.col("draw") < self.part))
        return F.when(left, self.children[0].place()).otherwise(self.children[1].place())

    def unsplit(self) -> list[Node]:
        if self.children:
            return [n for c in self.children for n in c.unsplit()]
        return [self] if self.shards > 1 else []


def _of_node(values: dict) -> Column:
    """The value of each row's node, from a few constants."""
    kind = F.array if isinstance(next(iter(values.values())), list) else None
    return F.create_map(*[c for k, v in values.items() for c in (
        F.lit(k), kind(*map(F.lit, v)) if kind else F.lit(v))])[F.col("node")]


def _split(placed: DataFrame, nodes: list[Node]) -> None:
    """Find the cuts of all nodes of one level together; the driver gets a few numbers per node."""
    place = [F.col("places")[d] for d in range(DIMENSIONS)]
    known = {r["node"]: r for r in placed.groupBy("node").agg(
        F.sum("size").alias("bytes"), F.array(*[F.max(p) - F.min(p) for p in place]).alias("widths")).collect()}
    nodes = [n for n in nodes if n.first in known]
    if not nodes:
        return
    for n in nodes:
        n.dimension = max(range(DIMENSIONS), key=known[n.first]["widths"].__getitem__)
    wanted = {n.first: known[n.first]["bytes"] * (n.shards // 2) / n.shards for n in nodes}
    below, low, high = ({n.first: v for n in nodes} for v in (0, 0, 1 << 52))
    along = placed.select("node", "size", F.col("places")[_of_node({n.first: n.dimension for n in nodes})].alias("at"))
    for _ in range(2):
        near = along.where((F.col("at") >= _of_node(low)) & (F.col("at") < _of_node(high)))
        cuts = {r["node"]: sorted(set(r["cuts"])) for r in near.groupBy("node").agg(
            F.percentile_approx("at", [i / CUTS for i in range(CUTS)], 20 * CUTS).alias("cuts")).collect()}
        step = F.size(F.filter(_of_node(cuts), lambda c: c <= F.col("at")))
        weight = {(r["node"], r["step"]): r["bytes"] for r in near.groupBy("node", step.alias("step")).agg(
            F.sum("size").alias("bytes")).collect()}
        for k, ends in cuts.items():
            below[k] += weight.get((k, 0), 0)
            for i, start in enumerate(ends, 1):
                w = weight.get((k, i), 0)
                if below[k] + w > wanted[k] or i == len(ends):
                    low[k], high[k] = start, (ends[i] if i < len(ends) else high[k])
                    break
                below[k] += w
    at_cut = {r["node"]: r["bytes"] for r in along.where(F.col("at") == _of_node(low)).groupBy("node").agg(
        F.sum("size").alias("bytes")).collect()}
    for n in nodes:
        k = n.first
        part = min(1.0, (wanted[k] - below[k]) / at_cut[k])
        if at_cut[k] < TOLERANCE * known[k]["bytes"] / n.shards:
            part = float(part > 0.5)
        n.cut, n.part = low[k], part


def build_tree(points: DataFrame, shards: int) -> Node:
    """The k-d tree of a metadata table; nodes without rows are split anywhere."""
    root = Node(0, shards)
    while nodes := root.unsplit():
        _split(points.withColumn("node", root.place()), nodes)
        for n in nodes:
            half = n.shards // 2
            n.children = (Node(n.first, half), Node(n.first + half, n.shards - half))
    return root


def shard_tree(docs: DataFrame, shards: int) -> Node:
    """Learn the tree from all documents; their metadata is written once and read for each level."""
    return build_tree(materialize(metadata(docs).select("size", "places", "draw")), shards)


def assign_shards(docs: DataFrame, tree: Node) -> DataFrame:
    """row (the document), size, text_crc32 and shard, from each row alone, without a shuffle."""
    return metadata(docs).select("row", "size", "text_crc32", tree.place().alias("shard"))


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``: the gapless position of each row in its shard.

    Rows are numbered in buckets of about SLOT_ROWS, which start where the
    buckets before them end, so no task holds a whole shard.  Rows of repeated
    ids may swap their places in a rerun; the set of slots stays the same.
    """
    rows = placed.count()
    bucketed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit(5)), F.lit(rows // SLOT_ROWS + 1)))
    sizes = materialize(bucketed.groupBy("shard", "bucket").count())
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(sizes.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size"))
    numbered = lookup(bucketed.withColumn("inside", inside), starts, ["shard", "bucket"])
    return numbered.withColumn("slot", F.col("start") + F.col("inside") - 1).drop("bucket", "inside", "start")
