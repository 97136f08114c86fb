"""Change-feed operators: de-duplication, latest state, as-of state and predecessors.

A change feed is delivered at least once and out of order. Everything here orders
changes of a customer by (changed_at, change_id), never by arrival.

"Latest change per customer" is a ``max`` over a struct whose leading fields are the
order key: an algebraic aggregate, so each partition pre-aggregates its rows before
the shuffle and a customer with very many changes costs one row per partition.
Redelivered copies are equal in every column, so they never change a maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators.ranking import running_totals

ORDER = ["changed_at", "change_id"]


def dedupe_changes(df: DataFrame) -> DataFrame:
    """One row per change_id (redelivered copies are identical)."""
    return df.dropDuplicates(["change_id"])


def latest_per_key(df: DataFrame, key: str = "customerID", order=ORDER, payload=()) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple: key, order columns, payload."""
    cols = list(order) + [c for c in payload if c not in order]
    agg = df.groupBy(key).agg(F.max(F.struct(*cols)).alias("_last"))
    return agg.select(key, *[F.col("_last." + c).alias(c) for c in cols])


def latest_changes(changes: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each customer's last change (optionally among changes at or before ``as_of``)."""
    if as_of is not None:
        changes = changes.where(F.col("changed_at") <= as_of)
    return latest_per_key(changes, "customerID", ORDER, ["op"] + S.ATTRIBUTE_COLUMNS)


def current_rows(latest: DataFrame) -> DataFrame:
    """Customers whose last change is an insert or update (deletes drop out)."""
    return latest.where(F.col("op").isin("INSERT", "UPDATE"))


def with_previous(df: DataFrame, key: str, ts: str, tie: str, carry, bucket_unit: str = "day") -> DataFrame:
    """Add ``prev_<c>`` for ``tie`` and each ``carry`` column: the previous row of the key.

    Rows of a key are ordered by (ts, tie). Instead of one window per key (a key with
    a huge history would be a single task), rows are windowed per (key, time bucket);
    the first row of a bucket takes its predecessor from the last row of the key's
    previous non-empty bucket, found on the small per-(key, bucket) table.
    """
    carry = [tie] + [c for c in carry if c != tie]
    d = df.withColumn("_pb", F.date_trunc(bucket_unit, F.col(ts)))
    w = Window.partitionBy(key, "_pb").orderBy(ts, tie)
    inner = d.select("*", F.row_number().over(w).alias("_pos"),
                     *[F.lag(c).over(w).alias("_lag_" + c) for c in carry])
    last = d.groupBy(key, "_pb").agg(F.max(F.struct(ts, *carry)).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_pb")
    before = last.select(key, "_pb", F.lag("_last").over(wb).alias("_before"))
    out = inner.join(before, [key, "_pb"], "left")
    first = F.col("_pos") == 1
    for c in carry:
        out = out.withColumn("prev_" + c, F.when(first, F.col("_before." + c)).otherwise(F.col("_lag_" + c)))
    return out.drop("_pb", "_pos", "_before", *["_lag_" + c for c in carry])


def churn_transitions(changes: DataFrame) -> DataFrame:
    """Flag ``is_transition``: Churn exactly 'Yes' right after a change with exactly 'No'.

    Keeps the input columns and adds ``prev_change_id`` and ``prev_Churn``.
    """
    prev = with_previous(changes, "customerID", "changed_at", "change_id", ["Churn"])
    return prev.withColumn("is_transition",
                           F.coalesce((F.col("Churn") == "Yes") & (F.col("prev_Churn") == "No"), F.lit(False)))


def validity_periods(changes: DataFrame) -> DataFrame:
    """One row per insert or update with its version and the period until the next change.

    Changes are ranked per customer in daily buckets, and a change finds its successor by
    (customer, rank), so a customer with a very long history is no single task.
    """
    numbered = changes.withColumn("_state", F.col("op").isin("INSERT", "UPDATE").cast("long"))
    day = F.floor(F.unix_seconds("changed_at") / F.lit(86_400))
    ranked = running_totals(numbered, ["customerID"], [F.col(c) for c in ORDER], day, ["_state"])
    successors = ranked.select("customerID", (F.col("_rank") - 1).alias("_rank"), F.col("changed_at").alias("valid_to"))
    return (ranked.where("_state = 1").join(successors, ["customerID", "_rank"], "left")
            .select("customerID", *S.ATTRIBUTE_COLUMNS, "change_id", F.col("cum__state").cast("bigint").alias("version"),
                    F.col("changed_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")))
