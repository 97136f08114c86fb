"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. Snapshot exports carry such
keys (a placeholder id for unmatched lines can hold a tenth of the table), so joins
on the customer key first find the hot keys and route their rows through a
broadcast join, while the rest
shuffles as usual. The hot set is bounded: a key must hold at least ``min_share`` of
the rows, so there are at most 1 / min_share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, min_share: float = HOT_SHARE, fraction: float = 0.01,
             min_sampled: int = 20) -> list:
    """Keys holding at least ``min_share`` of the rows, estimated from a row sample.

    A sample finds keys this heavy reliably and costs a fraction of a full count;
    a key missed or wrongly included only changes how rows are routed, never the
    result. At most 1 / min_share keys are returned.
    """
    sample = df.select(key).sample(withReplacement=False, fraction=fraction, seed=17)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_t"))
    hot = (counts.crossJoin(F.broadcast(total))
                 .where((F.col("_n") >= F.col("_t") * F.lit(min_share)) & (F.col("_n") >= min_sampled))
                 .select(key)
                 .limit(int(1 / min_share) + 1)
                 .collect())
    # Null is left out only here: as a filter it would make the total a second scan.
    return [r[key] for r in hot if r[key] is not None]


def join_splitting_hot_keys(big: DataFrame, other: DataFrame, key: str, how: str = "inner",
                            min_share: float = HOT_SHARE) -> DataFrame:
    """``big.join(other, key, how)`` with the hot keys of ``big`` broadcast-joined.

    ``other`` must hold at most one row per key (a per-customer table), so its rows
    for the hot keys are bounded by the number of hot keys and safe to broadcast.
    Supported ``how``: inner, left, left_semi, left_anti.
    """
    hot = hot_keys(big, key, min_share)
    if not hot:
        return big.join(other, key, how)
    is_hot = F.col(key).isin(hot)
    big_hot, big_cold = big.where(is_hot), big.where(~is_hot | F.col(key).isNull())
    other_hot, other_cold = other.where(is_hot), other.where(~is_hot)
    cold = big_cold.join(other_cold, key, how)
    warm = big_hot.join(F.broadcast(other_hot), key, how)
    return cold.unionByName(warm)
