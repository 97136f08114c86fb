"""Structured Streaming jobs over the subscriber change feed.

The feed is delivered at least once and out of order, so every job is written to be
insensitive to both:

* de-duplication and per-customer "latest change" state live in Spark's state store
  (``dropDuplicates`` and a ``max`` over a struct whose leading fields are
  (changed_at, change_id)), so redelivered copies and late rows never undo newer
  changes and nothing late is dropped;
* outputs are written per micro-batch with ``foreachBatch`` into a folder named by the
  batch id. Spark re-runs an interrupted batch with the same id and the same input,
  so the rewrite replaces the partial output and a restart neither loses nor
  double-counts rows. Readers take, per key, the row of the highest batch id;
* checkpoints sit under the shared ``spark.checkpoint.dir`` folder.

Each job runs with an ``availableNow`` trigger (process what has landed, then stop)
and returns the result table; scheduled again, it resumes from its checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnwise import schema as S
from churnwise.operators import weights as W
from churnwise.session import work_dir
from churnwise.sources.tables import score_weights, table_path

DEFAULT_VERSION = "lr-2024.10-bal"
# Version of the state and output layout under a job's folder; a change to either
# gets a new number so a job never resumes from state written in another layout.
STATE_LAYOUT = 2
LATEST_FIELDS = ["changed_at", "change_id", "op"] + S.ATTRIBUTE_COLUMNS


def stream_glob(path: str) -> str:
    """A glob naming ``path`` itself, so a single file can be a streaming source."""
    if any(ch in path for ch in "*?[{"):
        return path
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` (a file, folder or glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(S.change_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def job_root(spark: SparkSession, job: str, source: str) -> str:
    key = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return work_dir(spark, "streams", job, f"layout{STATE_LAYOUT}", key)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder.

    Only a replay of the same batch (after a stop) finds the folder already there; it
    replaces the partial output this job wrote for that batch with the same rows.
    """
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


def latest_by_key(log: DataFrame, keys, cols) -> DataFrame:
    """Per key, the columns from the highest batch that wrote the key."""
    agg = log.groupBy(*keys).agg(F.max(F.struct("batch", *cols)).alias("_l"))
    return agg.select(*keys, *[F.col("_l." + c).alias(c) for c in cols])


def _run(query_writer) -> None:
    q = query_writer.trigger(availableNow=True).start()
    q.awaitTermination()


# --- changes per hour ------------------------------------------------------------------

def changes_per_hour_stream_from(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Distinct changes and distinct customers per (UTC hour of changed_at, op).

    Two streaming aggregations keep the counts: one over changes de-duplicated by
    change_id, one over (hour, op, customer) triples de-duplicated; each emits the
    windows a batch touched ("update" mode), so late rows revise earlier hours.
    """
    root = root or job_root(spark, "changes_per_hour", source)
    src = change_stream(spark, source)
    hour = F.window("changed_at", "1 hour").start.alias("window_start")
    changes = (src.dropDuplicates(["change_id"])
                  .groupBy(hour, "op").agg(F.count(F.lit(1)).alias("changes")))
    customers = (src.select(hour, "op", "customerID").dropDuplicates(["window_start", "op", "customerID"])
                    .groupBy("window_start", "op").agg(F.count(F.lit(1)).alias("customers")))
    _run(changes.writeStream.outputMode("update")
                .option("checkpointLocation", f"{root}/checkpoints/changes")
                .foreachBatch(lambda df, b: write_batch(df, f"{root}/changes", b)))
    _run(customers.writeStream.outputMode("update")
                  .option("checkpointLocation", f"{root}/checkpoints/customers")
                  .foreachBatch(lambda df, b: write_batch(df, f"{root}/customers", b)))
    a = latest_by_key(read_batches(spark, f"{root}/changes"), ["window_start", "op"], ["changes"])
    c = latest_by_key(read_batches(spark, f"{root}/customers"), ["window_start", "op"], ["customers"])
    return (a.join(c, ["window_start", "op"], "inner")
             .select("window_start", "op", F.col("changes").cast("bigint"), F.col("customers").cast("bigint")))


def changes_per_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming change counts per hour and operation over the landed change feed."""
    return changes_per_hour_stream_from(spark, table_path(data_dir, "subscriber_changes"))


# --- current subscriber state --------------------------------------------------------------

def _latest_state(src: DataFrame) -> DataFrame:
    """Streaming aggregate: each customer's greatest (changed_at, change_id) change."""
    agg = src.groupBy("customerID").agg(F.max(F.struct(*LATEST_FIELDS)).alias("_l"))
    return agg.select("customerID", *[F.col("_l." + c).alias(c) for c in LATEST_FIELDS])


def current_state(spark: SparkSession, root: str, below_batch: int | None = None) -> DataFrame | None:
    """The state table: per customer the last change, from batches (optionally below one)."""
    log = read_batches(spark, root)
    if log is None:
        return None
    if below_batch is not None:
        log = log.where(F.col("batch") < below_batch)
    return latest_by_key(log, ["customerID"], LATEST_FIELDS)


def stream_merge_subscriber_changes_from(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Current-state subscriber table maintained from the change stream.

    A change applies only if it is newer than every change already applied to the
    customer; a delete removes the customer until a newer change. Output: one row per
    customer whose last change is an insert or update, with last_change_id and
    last_changed_at.
    """
    root = root or job_root(spark, "stream_merge", source)
    state = _latest_state(change_stream(spark, source))
    _run(state.writeStream.outputMode("update")
              .option("checkpointLocation", f"{root}/checkpoints/state")
              .foreachBatch(lambda df, b: write_batch(df, f"{root}/state", b)))
    cur = current_state(spark, f"{root}/state")
    return (cur.where(F.col("op").isin("INSERT", "UPDATE"))
               .select("customerID", *S.ATTRIBUTE_COLUMNS,
                       F.col("change_id").alias("last_change_id"), F.col("changed_at").alias("last_changed_at")))


def stream_merge_subscriber_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current subscriber rows maintained continuously from the change feed."""
    return stream_merge_subscriber_changes_from(spark, table_path(data_dir, "subscriber_changes"))


# --- churn counts per contract ---------------------------------------------------------------

def _segment_deltas(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """Retract each updated customer's previous contract and count its new one.

    The batch's new state is written first and read back; the previous state comes
    from batches before this one only. A re-run of the batch therefore rewrites the
    same state and computes the same deltas.
    """
    write_batch(batch, f"{root}/state", batch_id)
    new = spark.read.parquet(f"{root}/state/batch={batch_id}")
    old = current_state(spark, f"{root}/state", below_batch=batch_id)
    active = F.col("op").isin("INSERT", "UPDATE")
    churned = (F.col("Churn") == "Yes").cast("int")
    deltas = new.where(active).select("Contract", F.lit(1).alias("d_customers"), churned.alias("d_churned"))
    if old is not None:
        prev = old.join(new.select("customerID"), "customerID", "left_semi")
        deltas = deltas.unionByName(prev.where(active).select(
            "Contract", F.lit(-1).alias("d_customers"), (-churned).alias("d_churned")))
    deltas = (deltas.groupBy("Contract")
                    .agg(F.sum("d_customers").cast("bigint").alias("d_customers"),
                         F.sum(F.coalesce("d_churned", F.lit(0))).cast("bigint").alias("d_churned")))
    write_batch(deltas, f"{root}/deltas", batch_id)


def stream_segment_churn_counts_from(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Customers, churned and churn rate per contract over the current state.

    Counts are kept as per-batch deltas: when a change moves a customer, the old
    contract loses the customer and the new one gains it.
    """
    root = root or job_root(spark, "segment_churn_counts", source)
    state = _latest_state(change_stream(spark, source))
    _run(state.writeStream.outputMode("update")
              .option("checkpointLocation", f"{root}/checkpoints/state")
              .foreachBatch(lambda df, b: _segment_deltas(spark, df, root, b)))
    deltas = read_batches(spark, f"{root}/deltas")
    totals = (deltas.groupBy("Contract")
                    .agg(F.sum("d_customers").cast("bigint").alias("customers"),
                         F.sum("d_churned").cast("bigint").alias("churned")))
    return (totals.where(F.col("customers") > 0)
                  .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def stream_segment_churn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn counts per contract kept up to date from the change feed."""
    return stream_segment_churn_counts_from(spark, table_path(data_dir, "subscriber_changes"))


# --- scoring changes as they arrive ---------------------------------------------------------

def score_changed_subscribers_stream_from(spark: SparkSession, source: str, weights: DataFrame,
                                          version: str = DEFAULT_VERSION, root: str | None = None) -> DataFrame:
    """Score each distinct inserted or updated change with a stored model, exactly once.

    The Parquet file sink commits each batch's files in its own log, so restarts
    append every score once.
    """
    root = root or job_root(spark, "score_changes", source + "|" + version)
    models = W.load_models(weights.where(F.col("model_version") == version))
    if version not in models:
        raise ValueError(f"no coefficients for model version {version}")
    prob = W.probability(W.linear_predictor(models[version]))
    scored = (change_stream(spark, source)
              .where(F.col("op").isin("INSERT", "UPDATE"))
              .dropDuplicates(["change_id"])
              .select("change_id", "customerID", "changed_at", prob.alias("churn_probability")))
    _run(scored.writeStream.format("parquet").outputMode("append")
               .option("path", f"{root}/scores")
               .option("checkpointLocation", f"{root}/checkpoints/scores"))
    return spark.read.parquet(f"{root}/scores")


def score_changed_subscribers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of each new or changed subscriber from the stored model."""
    return score_changed_subscribers_stream_from(spark, table_path(data_dir, "subscriber_changes"),
                                                 score_weights(spark, data_dir))
