"""Jobs over the subscriber change feed: de-duplication, merge, as-of state and trends.

Changes are ordered per customer by (changed_at, change_id) whatever their arrival
order, and redelivered copies (same change_id, identical rows) count once.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import utc_date, utc_month
from churnwise.operators import changes as C
from churnwise.operators.skew import join_splitting_hot_keys
from churnwise.session import work_dir
from churnwise.sources.tables import subscriber_changes, subscribers
from churnwise.sources.versioned import publish, read_current

CHANGE_COLUMNS = ["change_id", "customerID", "op", "changed_at", "ingested_at"] + S.ATTRIBUTE_COLUMNS
DEFAULT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def dedupe_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct change_id with all 25 columns as stored."""
    return C.dedupe_changes(subscriber_changes(spark, data_dir)).select(*CHANGE_COLUMNS)


def merged_subscribers(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the feed to the snapshot: untouched rows (with repeats) plus each changed
    customer's last insert/update image; customers whose last change is a delete go.

    The anti join on customerID routes hot snapshot keys (such as a placeholder id)
    through a broadcast so no task receives a tenth of the table.
    """
    latest = C.latest_changes(changes)
    changed = latest.select("customerID")
    untouched = join_splitting_hot_keys(snapshot.select(*S.SUBSCRIBER_COLUMNS), changed, "customerID", "left_anti")
    updated = C.current_rows(latest).select(*S.SUBSCRIBER_COLUMNS)
    return untouched.unionByName(updated)


def merge_subscriber_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new subscriber table after the change feed is applied as upserts and deletes."""
    return merged_subscribers(subscribers(spark, data_dir), subscriber_changes(spark, data_dir))


def publish_merged_subscribers(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge and publish the result as a new version of the subscriber table.

    The table is replaced atomically (readers see the old or the new version only);
    rerunning with the same inputs publishes an identical version.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    root = table_root or work_dir(spark, "tables", "subscribers_merged", "layout2", key)
    publish(merge_subscriber_changes(spark, data_dir), root)
    return read_current(spark, root)


def subscriber_state_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's row as it stood at ``as_of`` by change time; deleted or unknown are absent."""
    latest = C.latest_changes(subscriber_changes(spark, data_dir), as_of=F.lit(as_of))
    return C.current_rows(latest).select("customerID", *S.ATTRIBUTE_COLUMNS, "change_id", "changed_at")


def subscriber_history(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Every state of every customer with the period in which it was valid, published as a table.

    A period ends at the customer's next change of any kind; a deletion ends one and
    starts none. Rerunning on the same feed publishes the same rows again.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    root = table_root or work_dir(spark, "tables", "subscriber_history", key)
    publish(C.validity_periods(C.dedupe_changes(subscriber_changes(spark, data_dir))), root)
    return read_current(spark, root)


def late_changes_by_day(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC ingestion date: changes, late ones (lateness > L), max lateness, late share."""
    ch = C.dedupe_changes(subscriber_changes(spark, data_dir).select("change_id", "changed_at", "ingested_at"))
    lateness_us = F.unix_micros("ingested_at") - F.unix_micros("changed_at")
    agg = (ch.withColumn("ingest_date", utc_date("ingested_at", spark))
             .groupBy("ingest_date")
             .agg(F.count(F.lit(1)).alias("changes"),
                  F.count_if(lateness_us > F.lit(late_after_seconds * 1_000_000)).alias("late"),
                  F.max(lateness_us).alias("_max_us")))
    return agg.select("ingest_date", F.col("changes").cast("bigint"), F.col("late").cast("bigint"),
                      F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("bigint").alias("max_lateness_seconds"),
                      (F.col("late") / F.col("changes")).alias("late_share"))


def churn_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes turning a customer from Churn 'No' to 'Yes', with the previous change's id."""
    ch = C.dedupe_changes(subscriber_changes(spark, data_dir).select(
        "change_id", "customerID", "changed_at", "Churn"))
    t = C.churn_transitions(ch).where("is_transition")
    return t.select("customerID", "change_id", "changed_at", F.col("prev_change_id").alias("previous_change_id"))


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of change: changes, customers, churn transitions, inserts, deletions."""
    ch = C.dedupe_changes(subscriber_changes(spark, data_dir).select(
        "change_id", "customerID", "op", "changed_at", "Churn"))
    flagged = C.churn_transitions(ch)
    agg = (flagged.withColumn("month", utc_month("changed_at", spark))
                  .groupBy("month")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("changes"),
                       F.count_distinct("customerID").cast("bigint").alias("customers"),
                       F.count_if("is_transition").cast("bigint").alias("churn_transitions"),
                       F.count_if(F.col("op") == "INSERT").cast("bigint").alias("inserts"),
                       F.count_if(F.col("op") == "DELETE").cast("bigint").alias("deletions")))
    return agg
