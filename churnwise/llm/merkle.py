"""A Merkle manifest of a dataset: one digest that fixes every row, and a proof for each row.

Every row is a leaf: the SHA-256 of its fields. The leaves of one source, in order of id, form
a tree in which ``FANOUT`` neighbours have one parent; the tops of these trees, in order of
source, form one more tree, whose top is the root. A row's proof holds its siblings on the way
up, so anyone who knows the root can check one row without the others.

A level is built by a pivot: conditional aggregates spread the children of each parent over
``FANOUT`` slot columns. All slots together hash to the parent; the slots before and after a
child's own are its siblings. Each node hands its proof on to its children, so a row is only
joined with its own parent and no join meets a source that holds most of the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import materialize

#: Children of one parent.
FANOUT = 16
#: The fields of a document that its leaf fixes.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: list[str] | tuple[str, ...]) -> Column:
    """SHA-256 of the fields one after the other: each its length in bytes, a colon and its value, or - for null."""
    values = [F.col(f"`{f}`").cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def number_leaves(leaves: DataFrame, *order: str) -> DataFrame:
    """Add each leaf's ``position`` in its ``tree`` and how many ``nodes`` the tree's lowest level has.

    Rows are sorted in ranges over all tasks and numbered there; only the counts of each
    range are added up in a window, so a tree may hold most of the rows.
    """
    placed = materialize(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("place", F.monotonically_increasing_id()), "merkle")
    part = F.shiftright("place", 33)
    ranges = placed.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("leaves"))
    whole = Window.partitionBy("tree")
    before = F.sum("leaves").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("leaves").over(whole).alias("nodes"))
    return materialize(placed.withColumn("part", part).join(ranges, ["tree", "part"])
                       .withColumn("position", F.col("place") + F.col("shift")).drop("part", "place", "shift"), "merkle")


def _slots(prefix: str) -> list[str]:
    return [f"{prefix}{k}" for k in range(FANOUT)]


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: each parent with its children in slot columns."""
    slot = F.col("position") % FANOUT
    return (nodes.groupBy("tree", F.ceil(F.col("nodes") / FANOUT).alias("nodes"),
                          F.floor(F.col("position") / FANOUT).alias("position"))
            .agg(*[F.max(F.when(slot == k, F.col("digest"))).alias(name) for k, name in enumerate(_slots("child"))])
            .withColumn("digest", F.sha2(F.concat_ws("", *_slots("child")), 256)))


def _under(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Nodes with what their parents know, and their own siblings put before the parent's proof."""
    known = parents.withColumnsRenamed({**dict(zip(_slots("child"), _slots("beside"))), "position": "parent"})
    slot = F.col("position") % FANOUT
    siblings = F.struct(
        F.concat_ws("", *[F.when(slot > k, F.col(name)) for k, name in enumerate(_slots("beside"))]).alias("left"),
        F.concat_ws("", *[F.when(slot < k, F.col(name)) for k, name in enumerate(_slots("beside"))]).alias("right"))
    return (nodes.withColumn("parent", F.floor(F.col("position") / FANOUT))
            .join(known.drop("nodes", "digest"), ["tree", "parent"])
            .withColumn("proof", F.concat(F.array(siblings), "proof")).drop("parent", *_slots("beside")))


def prove(leaves: DataFrame, of_tops: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add to numbered leaves their ``proof`` and the columns that ``of_tops`` gives for their tree's top.

    ``of_tops`` gets ``tree, digest`` of each tree's top and returns ``tree``, the ``proof``
    that goes on from there, and any further columns.
    """
    levels, widest = [leaves], leaves.agg(F.max("nodes")).first()[0] or 0
    while widest > 1:
        levels.append(materialize(_parents(levels[-1].where("nodes > 1")), "merkle"))
        widest = -(-widest // FANOUT)
    tops = of_tops(reduce(DataFrame.union, [level.where("nodes = 1").select("tree", "digest") for level in levels]))
    found = None
    for level in reversed(levels):
        done = level.where("nodes = 1").join(tops, "tree")
        found = done if found is None else done.unionByName(_under(level.where("nodes > 1"), found))
    return found


def fold(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf leads to: hashed with its siblings, level by level."""
    return F.aggregate(proof, F.col(leaf), lambda node, beside: F.sha2(F.concat(beside.left, node, beside.right), 256))


def dataset_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, source: str = "source", order: str = "doc_id",
                     received: dict[str, str] | None = None) -> DataFrame:
    """Return ``<order>, leaf, subroot, root, proof, proof_sha256, folded_root, verified`` for every row of ``docs``.

    ``received`` names columns that hold some fields as they arrived elsewhere. The root is
    then folded from what arrived, and ``verified`` tells whether it is still the manifest's.

    Null fields have a mark of their own, so null and empty text differ. Rows without a source
    form the first tree; rows without an id come first in theirs, and rows that share an id are
    ordered by digest, so the root does not depend on the order of the input. A source's only
    row is the top of its tree. Other columns are ignored; an empty table gives an empty result.
    """
    arrived = [(received or {}).get(f, f) for f in fields]
    no_steps = F.array().cast("array<struct<left: string, right: string>>")
    leaves = materialize(docs.select(
        F.coalesce(F.concat(F.lit(":"), F.col(f"`{source}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{order}`").alias("row_id"), leaf_digest(fields).alias("digest"),
        (leaf_digest(arrived) if received else F.lit(None).cast("string")).alias("arrived")), "merkle")

    def join_sources(tops: DataFrame) -> DataFrame:
        sources = number_leaves(tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source")
        proven = prove(sources, lambda top: top.select("tree", no_steps.alias("proof"), F.col("digest").alias("root")))
        return materialize(proven.select(F.col("source").alias("tree"), "proof", "root",
                                         F.col("digest").alias("subroot")), "merkle")

    rows = prove(number_leaves(leaves, "row_id", "digest"), join_sources)
    siblings = F.array_join(F.transform("proof", lambda beside: F.concat(beside.left, beside.right)), "")
    rows = rows.withColumn("arrived", F.coalesce("arrived", "digest")).withColumn("folded_root", fold("arrived"))
    return rows.select(F.col("row_id").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "proof",
                       F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))
