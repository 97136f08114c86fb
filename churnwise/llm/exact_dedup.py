"""Exact de-duplication of documents as a stateful stream.

Every document becomes a digest row: the SHA-256 of its text with runs of ASCII white
space made one space, its id and the file that holds it. A Structured Streaming query
folds these rows into keyed state in RocksDB, on disk and without expiry: for each digest
the document that stays (the smallest id) and where its content lies. A document whose
digest is already taken is a hit, and only for hits are the full texts read and compared
byte for byte. All of it is DataFrame operations; state and arrivals live in the shared
work folder, so a restarted run goes on where the last one committed.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.storage import join_keys, text_of
from churnwise.session import fresh_dir, materialize

#: State on disk, and no disk space taken in advance: state has many partitions, most of them small.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_ARRIVALS = "doc_id long, text_sha256 string, file string"


def normalised(column: str = "text") -> Column:
    """The text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(text_of(column), r"[\x20\x09-\x0D]+", " ")


def digest_rows(docs: DataFrame, digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """Digest, id and content locator of each document; works on batch and streaming frames."""
    return docs.select(F.col("doc_id").cast("long"), digest(normalised()).alias("text_sha256"),
                       F.input_file_name().alias("file"))


def update_state(spark: SparkSession, root: str) -> None:
    """Fold all digest rows that arrived under ``root`` since the last call into the keyed state."""
    before = {key: spark.conf.get(key, None) for key in _STATE_SETTINGS}
    for key, value in _STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        arrivals = spark.readStream.schema(_ARRIVALS).parquet(f"{root}/arrivals")
        (arrivals.groupBy("text_sha256").agg(F.min(F.when(
             F.col("doc_id").isNotNull(), F.struct("doc_id", "file"))).alias("first"))
         .writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{root}/state")
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The keyed state: ``text_sha256``, the id that stays and the file with its content."""
    state = spark.read.format("statestore").load(f"{root}/state")
    first = F.col("value").getField(state.schema["value"].dataType.names[-1])
    return state.select("key.text_sha256", first["doc_id"].alias("keep_id"), first["file"].alias("keep_file"))


def exact_duplicates(docs: DataFrame, state_dir: str | None = None, earlier: DataFrame | None = None,
                     digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each document of ``docs``.

    Texts are equal when they are identical after white-space runs are made one space;
    null counts as empty. Of equal texts the smallest id stays, and ``group_size`` counts
    the equal documents of ``docs``. Rows that repeat both id and text are one document
    and returned once. A row without an id never displaces one that has an id; it is
    matched by digest alone. Other columns are ignored, and an empty table gives an empty
    result.

    With ``state_dir`` the state is kept between calls and documents are also held
    against those of earlier calls. Their texts are read from the Parquet files that the
    state names, or from ``earlier`` (doc_id, text) if given. A text that is needed and
    cannot be found there is an error; no hit is taken on its digest alone.
    """
    return _settle(docs, state_dir, earlier, digest).drop("rows")


def _located_texts(hits: DataFrame, found: DataFrame) -> DataFrame | None:
    """The texts of earlier calls that ``hits`` are to be compared with, from the files that hold them."""
    here = found.select(F.col("doc_id").alias("keep_id"), "text_sha256")
    files = [r["keep_file"] for r in hits.join(here, ["keep_id", "text_sha256"], "left_anti")
             .select("keep_file").distinct().collect()]
    if not all(files):
        raise ValueError("earlier documents did not come from files; pass their texts as earlier")
    return hits.sparkSession.read.parquet(*map(unquote, files)) if files else None


def _settle(docs: DataFrame, state_dir: str | None = None, earlier: DataFrame | None = None,
            digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """The result of ``exact_duplicates``, and how many ``rows`` of ``docs`` repeat each id and text."""
    spark = docs.sparkSession
    root = state_dir or fresh_dir(spark, "exact-dedup")
    arrived = f"{root}/arrivals/run={uuid.uuid4().hex}"
    digest_rows(docs, digest).write.parquet(arrived)
    update_state(spark, root)
    locator = ["keep_file"] if state_dir else []  # without kept state, all texts are in docs
    found = materialize(
        spark.read.schema(_ARRIVALS).parquet(arrived).groupBy("doc_id", "text_sha256").agg(F.count("*").alias("rows"))
        .join(read_state(spark, root).select("text_sha256", "keep_id", *locator), "text_sha256"), "exact-dedup")

    hits = materialize(found.where("doc_id <> keep_id"), "exact-dedup")
    ids = materialize(hits.select(F.explode(F.array("doc_id", "keep_id")).alias("doc_id")).distinct(), "exact-dedup")
    contents = docs.select("doc_id", "text")
    if state_dir and earlier is None:
        earlier = _located_texts(hits, found)
    if earlier is not None:
        contents = contents.union(earlier.select("doc_id", "text"))
    texts = materialize(join_keys(contents, ids, "doc_id", "left_semi")
                        .select("doc_id", normalised().alias("content")), "exact-dedup")
    texts = texts.withColumn("text_sha256", digest(F.col("content")))
    checked = (hits.join(texts, ["doc_id", "text_sha256"])
               .join(texts.select(F.col("doc_id").alias("keep_id"), "text_sha256",
                                  F.col("content").alias("kept_content")), ["keep_id", "text_sha256"]))
    if state_dir and hits.join(checked, ["doc_id", "text_sha256"], "left_anti").limit(1).count():
        raise ValueError("texts of earlier documents are no longer where the state has them; pass them as earlier")
    # Different texts under one digest: they are told apart by their whole content instead.
    unlike = materialize(checked.where("content <> kept_content").select("doc_id", "text_sha256", "content"),
                         "exact-dedup")
    apart = unlike.join(unlike.groupBy("text_sha256", "content").agg(F.min("doc_id").alias("own_keep")),
                        ["text_sha256", "content"]).select("doc_id", "text_sha256", "own_keep").distinct()
    settled = materialize(found.join(apart, ["doc_id", "text_sha256"], "left")
                          .select("doc_id", F.coalesce("own_keep", "keep_id").alias("keep_id"), "text_sha256", "rows"),
                          "exact-dedup")
    sizes = (settled.groupBy("text_sha256", "keep_id").agg(F.count("*").alias("group_size"))
             .withColumnsRenamed({"text_sha256": "d", "keep_id": "k"}))
    return (settled.join(sizes, F.col("text_sha256").eqNullSafe(F.col("d")) & F.col("keep_id").eqNullSafe(F.col("k")))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256", "rows"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text: of the smallest id, or without an id if no row of that text has one.

    Of rows that repeat both id and text, the one with the least text in its original white space stays.
    Null text counts as empty. All columns are kept, whatever their names.
    """
    found = _settle(docs).where("not kept or rows > 1")
    keys = materialize(found.select(F.col("doc_id").alias("copy_id"), "text_sha256", "kept"), "exact-dedup")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = (F.col("row.doc_id").cast("long").eqNullSafe(F.col("copy_id"))
            & (F.sha2(normalised("row.text"), 256) == F.col("text_sha256")))
    repeated = (join_keys(rows, keys.where("kept"), same).groupBy("copy_id", "text_sha256")
                .agg(F.min_by("row", text_of("row.text")).alias("row")))
    return join_keys(rows, keys, same, "left_anti").union(repeated.select("row")).select("row.*")
