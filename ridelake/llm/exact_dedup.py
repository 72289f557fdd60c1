"""Exact deduplication of a document stream, using keyed state that never expires.

For each digest, RocksDB stores the id of the first document seen and its locator (file path and
row index). No text is stored in state. When a later document has the same digest, both texts are
fetched by locator and compared in full, so a hash collision never merges different texts.

Only built-in functions run on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    sha2,
    struct,
)
from pyspark.sql.types import StructType

from ridelake.llm.corpus import lower_ascii, select_texts, text_or_empty
from ridelake.llm.skew import salted_join, with_group_totals
from ridelake.llm.tables import MaterializedTable, Workspace, materialize_for_session
from ridelake.session import session_with_settings
from ridelake.sources import storage
from ridelake.streaming.runner import await_streams, stream_resume, build_stream_writer

_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.allowFAllocate": "false",
    f"{_STORE}.unloadOnCommit": "true",
}
_LOCATOR_TYPE = "struct<file: string, row: long>"
_INPUT_SCHEMA = f"digest string, doc_id long, locator {_LOCATOR_TYPE}"
_DECISION_SCHEMA = (
    f"{_INPUT_SCHEMA}, first_id long, is_copy boolean, collided_text string"
)
_MOST_NAMED_FILES = 1000


def _sha256(text: Column) -> Column:
    return sha2(text, 256)


def _resolve_stream_path(spark: SparkSession, source: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    fs, path = storage.get_filesystem_and_path(spark, source)
    return (
        f"{path.getParent().toString()}/{{{path.getName()}}}"
        if fs.isFile(path)
        else source
    )


class StreamingDeduplicator:
    """Incrementally detects duplicates in a Parquet source. Source files must stay in place.

    State, checkpoints and results are stored in ``folder``; a new instance resumes from there.
    Texts are compared byte for byte after ``normalise``, with null treated as empty. Every row
    counts as a document, even if its id is null or duplicated. Pass ``schema`` if the id and text
    columns have types other than long and string.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        schema: StructType | None = None,
        normalise: Callable[[Column], Column] = lower_ascii,
        digest: Callable[[Column], Column] = _sha256,
    ):
        self._spark = spark
        self._source = source
        self._folder = folder
        self._schema = schema or f"`{id_col}` long, `{text_col}` string"
        self._doc_id = col(id_col).cast("long").alias("doc_id")
        self._text = text_or_empty(text_col)
        self._normalise = normalise
        self._digest = digest(normalise(self._text)).cast("string").alias("digest")
        self._locator = struct(
            col("_metadata.file_path").alias("file"),
            col("_metadata.row_index").alias("row"),
        ).alias("locator")
        storage.make_folder(spark, f"{folder}/verdicts")

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process each file that has arrived since the last call exactly once."""
        spark = session_with_settings(self._spark, _ROCKSDB_STATE_CONFIG)
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        staging_path = f"{self._folder}/arrivals"

        # Stage the digests first, because the second stream reads its input twice.
        reader = spark.readStream.schema(self._schema).options(**rate_limit)
        documents = reader.parquet(_resolve_stream_path(spark, self._source))
        digests = documents.select(self._digest, self._doc_id, self._locator)
        staging_writer = (
            build_stream_writer(digests, self._folder)
            .format("parquet")
            .option("path", staging_path)
        )
        await_streams(stream_resume(spark, staging_writer, f"{self._folder}/reading"))

        incoming = (
            spark.readStream.schema(_INPUT_SCHEMA)
            .options(**rate_limit)
            .parquet(staging_path)
        )
        # Order by batch timestamp first so that later batches keep a digest's first document.
        entry = struct(current_timestamp().alias("at"), "doc_id", "locator")
        by_digest = incoming.select("digest", entry.alias("first")).groupBy("digest")
        state_updates = by_digest.agg(F.min("first").alias("first"))
        combined = state_updates.unionByName(incoming, allowMissingColumns=True)
        dedup_writer = (
            build_stream_writer(combined, self._folder)
            .outputMode("update")
            .foreachBatch(self._judge)
        )
        await_streams(stream_resume(spark, dedup_writer, f"{self._folder}/state"))

    def verdicts(self) -> DataFrame:
        """Return one row per processed document, with the ``first_id`` seen for its ``digest``.

        ``is_copy`` flags later duplicates of that first document. On a hash collision (same
        digest, different text), the normalised text is stored in ``collided_text``.
        """
        reader = self._spark.read.schema(_DECISION_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self._folder}/verdicts")

    def groups(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, digest`` for each processed document.

        Each group of identical texts keeps its largest id, with null ordered lowest. Exactly one
        row per group is marked ``kept``, even if that id is duplicated.
        """
        row_key = struct("doc_id", "locator")
        return with_group_totals(
            self.verdicts(),
            ["first_id", "digest", "collided_text"],
            ["locator"],
            keeper=(F.max, row_key),
            group_size=(F.sum, lit(1)),
        ).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("keeper.locator") == col("locator")).alias("kept"),
            "digest",
        )

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the results of one micro-batch. A replayed batch overwrites its own output."""
        with Workspace(self._spark, "exact-copies") as workspace:
            rows = workspace.table(batch_df, "batch").rows
            incoming = rows.filter(col("first").isNull()).drop("first")
            first_seen = rows.filter(col("first").isNotNull()).select(
                "digest",
                col("first.doc_id").alias("first_id"),
                col("first.locator").alias("first_locator"),
            )
            matched = workspace.table(
                salted_join(incoming, first_seen, ["digest"], ["locator"]), "matched"
            )
            is_candidate = col("locator") != col("first_locator")
            collisions = self._collisions(matched.rows.filter(is_candidate), workspace)
            (
                matched.rows.join(collisions, "locator", "left")
                .withColumn("is_copy", is_candidate & col("collided_text").isNull())
                .drop("first_locator")
                .write.parquet(f"{self._folder}/verdicts/{batch_id}", mode="overwrite")
            )

    def _collisions(self, candidates: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the candidates whose text differs from that of their digest's first document."""
        candidates = candidates.select("locator", "first_locator")
        locators = candidates.select(
            explode(array(*candidates.columns)).alias("locator")
        ).distinct()
        texts = workspace.table(
            self._fetch(workspace.table(locators, "wanted")), "texts"
        ).rows
        first_texts = texts.toDF("first_locator", "first_text")
        key_counts = candidates.groupBy("first_locator").agg(
            count("*").alias("members")
        )
        candidate_texts = candidates.join(texts, "locator")
        return (
            salted_join(
                candidate_texts,
                first_texts,
                ["first_locator"],
                ["locator"],
                sizes=key_counts,
            )
            .filter(col("text") != col("first_text"))
            .select("locator", col("text").alias("collided_text"))
        )

    def _fetch(self, locators: MaterializedTable) -> DataFrame:
        """Read the normalised texts at the locators, pruning by path if few files are needed."""
        documents = self._spark.read.schema(self._schema).parquet(self._source)
        files = (
            locators.rows.select("locator.file").distinct().take(_MOST_NAMED_FILES + 1)
        )
        if len(files) <= _MOST_NAMED_FILES:
            documents = documents.filter(
                col("_metadata.file_path").isin([f.file for f in files])
            )
        texts = documents.select(self._locator, self._text.alias("text"))
        matched = texts.join(locators.join_side(row_bytes=256), "locator", "semi")
        return matched.withColumn("text", self._normalise(col("text")))


def find_exact_duplicates(
    spark: SparkSession,
    source: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Compute ``StreamingDeduplicator.groups`` for a Parquet table snapshot, using fresh state."""
    schema = spark.read.parquet(source).select(id_col, text_col).schema
    options |= {"id_col": id_col, "text_col": text_col, "schema": schema}
    with Workspace(spark, "exact-dedup") as workspace:
        deduplicator = StreamingDeduplicator(
            spark, source, workspace.path("stream"), **options
        )
        deduplicator.catch_up()
        return materialize_for_session(deduplicator.groups(), "exact-groups").rows


def exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Run ``find_exact_duplicates`` on a DataFrame, staged as Parquet to give each row a locator.

    Empty input produces an empty result.
    """
    with Workspace(docs.sparkSession, "landed-texts") as workspace:
        source = workspace.path("texts")
        select_texts(docs, id_col, text_col).write.parquet(source)
        return find_exact_duplicates(docs.sparkSession, source, **options)
