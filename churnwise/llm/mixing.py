"""Mix overlapping sources to target sizes by min-cost flow.

Documents are summed up by membership pattern: the set of sources that they belong to. A
flow network routes the words of each pattern to the quotas of its sources. Taking a
pattern once costs nothing, every further time costs more than the one before, so
repetition is spread out and used last. The flow fixes how many words each pattern gives;
documents are then chosen by a seeded hash, whole, so that the pattern gives that much.

Only one row per pattern reaches the driver, never one per document.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import join_keys, text_of
from churnwise.session import materialize

#: A document is repeated at most so many times.
MOST_COPIES = 3
#: Documents among which the last words of a pattern are chosen, in one task.
BUCKET_DOCUMENTS = 20_000


def word_count(column: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.regexp_count(text_of(column), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def capped_targets(sizes: dict, weights: dict, most: float = MOST_COPIES) -> dict:
    """Share the total size by weight; no source gets over ``most`` times its size, others take the excess."""
    targets, left, free = {}, float(sum(sizes.values())), set(sizes)
    while free:
        total = sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / total > most * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total for s in free}
        targets |= {s: float(most * sizes[s]) for s in over}
        left -= sum(targets[s] for s in over)
        free -= over
    return targets


def cyclic_weights(sources, cycle=(1, 2, 3)) -> dict:
    """Weights 1, 2, 3, 1, ... for sources in code-point order, null last."""
    return {s: cycle[i % len(cycle)] for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def route(patterns: list[tuple], sizes: list[int], quotas: dict, most: int = MOST_COPIES) -> list[int]:
    """Words that each pattern gives in a cheapest flow that fills the quotas as far as can be.

    ``patterns[i]`` lists the sources of pattern i. Arcs from the start to a pattern stand
    for its first, second, ... copy and cost 0, 1, ...; shortest augmenting paths find the
    flow (Bellman-Ford with a queue, as residual arcs have negative costs).
    """
    names = list(quotas)
    first_source, start = len(patterns), len(patterns) + len(names)
    end = start + 1
    arcs: list[list] = []
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def arc(a, b, room, cost):
        for tail, x in ((a, [b, room, cost]), (b, [a, 0, -cost])):
            out[tail].append(len(arcs))
            arcs.append(x)

    for i, (members, size) in enumerate(zip(patterns, sizes)):
        for copy in range(most):
            arc(start, i, size, copy)
        for s in members:
            arc(i, first_source + names.index(s), most * size, 0)
    for k, s in enumerate(names):
        arc(first_source + k, end, round(quotas[s]), 0)
    while True:
        cost, via, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                b, room, c = arcs[e]
                if room > 0 and cost[a] + c < cost.get(b, float("inf")):
                    cost[b], via[b] = cost[a] + c, e
                    queue.append(b)
        if end not in cost:
            break
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        flow = min(arcs[e][1] for e in path)
        for e in path:
            arcs[e][1] -= flow
            arcs[e ^ 1][1] += flow
    return [sum(arcs[e ^ 1][1] for e in out[start] if arcs[e][0] == i) for i in range(len(patterns))]


def _choose(rows: pd.DataFrame) -> pd.DataFrame:
    """In hash order, give one more copy to each document that still fits; then the nearest smallest one."""
    rows = rows.sort_values(["place", "size", "doc_id", "mark"], kind="stable")
    left, extra = int(rows["left"].iloc[0]), []
    for size in rows["size"].tolist():
        extra.append(0 < size <= left)
        left -= size if extra[-1] else 0
    more = rows["size"].where(~pd.Series(extra, rows.index) & (rows["size"] > 0))
    if more.notna().any() and more.min() < 2 * left:
        extra[rows.index.get_loc(more.idxmin())] = True
    return rows.assign(copies=rows["copies"] + pd.Series(extra, rows.index).astype("int64"))[
        ["doc_id", "mix_row", "sources", "size", "copies"]]


def mix_sources(docs: DataFrame, quotas: dict, seed: int = 0, most: int = MOST_COPIES) -> DataFrame:
    """Return ``doc_id, sources, size, copies`` for each row of ``docs`` (doc_id, sources array, size).

    ``quotas`` maps each source to the words wanted from it; null is a source like any
    other. ``copies`` says how often the document is taken (0 to ``most``). Empty documents
    are never taken. Repeated rows are chosen one by one, and rows without an id too; the
    same rows and seed give the same choice. Fails for a source without a quota. Other
    columns are ignored.
    """
    none = F.lit(None).cast("long")
    rows = docs.select("doc_id", none.alias("mark"), none.alias("mix_row"), "sources", "size")
    return _mix_rows(rows, quotas, seed, most).drop("mix_row")


def _mix_rows(docs: DataFrame, quotas: dict, seed: int, most: int = MOST_COPIES) -> DataFrame:
    """``mix_sources`` for rows with two more numbers.

    ``mark`` tells rows apart that have no id, and ``mix_row`` is returned as it is.
    """
    docs = materialize(docs.select(*[F.col(c).cast("long") for c in ("doc_id", "mark", "mix_row")],
                                   F.array_sort(F.array_distinct("sources")).alias("sources"),
                                   F.coalesce("size", F.lit(0)).cast("long").alias("size")), "mixing")
    patterns = docs.groupBy("sources").agg(F.sum("size").alias("words"), F.count("*").alias("documents")).collect()
    given = route([tuple(p["sources"]) for p in patterns], [p["words"] for p in patterns], quotas, most)
    plan = docs.sparkSession.createDataFrame(
        [(p["sources"], g // p["words"] if p["words"] else 0, g % p["words"] if p["words"] else 0,
          -(-p["documents"] // BUCKET_DOCUMENTS)) for p, g in zip(patterns, given)],
        "of array<string>, copies long, rest long, buckets long")

    place = F.xxhash64(F.coalesce("doc_id", "mark"), F.lit(seed))
    dealt = materialize(join_keys(docs, plan, F.col("sources") == F.col("of"), "inner")
                        .select("doc_id", "mark", "mix_row", "sources", "size", "copies", "rest", place.alias("place"),
                                F.pmod(place, "buckets").alias("bucket")), "mixing")
    sums = dealt.groupBy("sources", "bucket", "rest").agg(F.sum("size").alias("words"))
    before = "coalesce(sum(words) over (partition by sources order by bucket rows between unbounded preceding and 1 preceding), 0)"
    buckets = materialize(sums.select(F.col("sources").alias("of"), F.col("bucket").alias("b"), "words",
                                      (F.col("rest") - F.expr(before)).alias("left")), "mixing")
    rows = join_keys(dealt.drop("rest"), buckets, (F.col("sources") == F.col("of")) & (F.col("bucket") == F.col("b")))
    last = F.col("left").between(1, F.col("words") - 1)
    whole = rows.where(~last).select("doc_id", "mix_row", "sources", "size", (F.col("copies") + (
        (F.col("left") > 0) & (F.col("size") > 0)).cast("long")).alias("copies"))
    chosen = (rows.where(last).select("doc_id", "mark", "mix_row", "sources", "size", "copies", "place", "left").groupBy("sources")
              .applyInPandas(_choose, "doc_id long, mix_row long, sources array<string>, size long, copies long"))
    return whole.union(chosen)


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Mix documents (doc_id, source, text) whose sources weigh 1, 2, 3 in turn, the total size unchanged.

    Returns ``doc_id, size, source_size, target, taken, copies``: sizes in words, the
    source's target and the words taken from the document, repetitions counted. Null text
    counts as empty, a null source is a source like any other, repeated rows are chosen one
    by one, other columns are ignored, and an empty table gives an empty result.
    """
    return _mix_documents(docs.select("doc_id", "source", "text", F.lit(None).alias("mix_row")), seed).drop("mix_row")


def _mix_documents(docs: DataFrame, seed: int) -> DataFrame:
    """``mix_documents`` for rows with a number ``mix_row``, which is returned too."""
    sized = materialize(docs.select("doc_id", F.col("mix_row").cast("long"), F.xxhash64("text").alias("mark"), F.array(F.col("source").cast("string")).alias("sources"),
                                    word_count().alias("size")), "mixing")
    sizes = {r["source"]: r["size"] for r in
             sized.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("size")).collect()}
    targets = capped_targets(sizes, cyclic_weights(sizes))
    table = docs.sparkSession.createDataFrame([([s], sizes[s], targets[s]) for s in sizes],
                                              "sources array<string>, source_size long, target double")
    return (join_keys(_mix_rows(sized, targets, seed), table, "sources")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "mix_row"))


def mixed_rows(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once, or repeated, with all their columns.

    Rows are chosen as in ``mix_documents``, so empty texts are left out.
    """
    rows = materialize(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                   F.monotonically_increasing_id().alias("mix_row")), "mixing")
    copies = materialize(_mix_documents(rows.select("row.doc_id", "row.source", "row.text", "mix_row"), seed)
                         .where("copies > 0").select("mix_row", F.col("copies").cast("int").alias("copies")), "mixing")
    return (join_keys(rows, copies, "mix_row").select("row", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*"))
