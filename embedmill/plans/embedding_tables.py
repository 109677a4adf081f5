"""Embedding tables that are updated incrementally, without re-encoding every row.

Each table records its initial encoder configuration, including the model weights, and rejects any other
because the resulting vectors would not be comparable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill import storage
from embedmill.cluster import (
    broadcast_if_small,
    checkpoint_with_metrics,
    estimate_task_count,
)
from embedmill.functions.embeddings import text_embedding
from embedmill.models import EncoderConfig
from embedmill.operators.embedding import embed_documents
from embedmill.operators.joins import content_digest
from embedmill.operators.parsing import TextLayout
from embedmill.plans.restarts import get_encoder_metadata
from embedmill.schemas import EMBEDDING
from embedmill.sources.keyed_table import PATCH_COL, KeyedTable
from embedmill.sources.manifests import read_manifest, ensure_manifest_matches

BUCKETS = 16

_MANIFEST = "_table.json"
_RECENCY_COLS = ["revised_at", "revision_id"]
_DIGEST_COL = "summary_digest"
_RECENCY_AND_DIGEST_BYTES = 80


class LineEmbeddingTable:
    """Embeddings of the lines of text files, each traceable to its `file_name` and `line_no`.

    The folder contains two tables: `records` for embeddings and `quarantine` for malformed lines.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = storage.qualify_path(path)
        self.records = KeyedTable(
            spark, f"{path}/records", key="file_name", spread_by=["line_no"]
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", key="file_name", spread_by=["line_no"]
        )

    def load(
        self,
        lines_df: DataFrame,
        config: EncoderConfig,
        layout: TextLayout = TextLayout(),
    ) -> None:
        """Embed the numbered lines of complete files, overwriting all existing rows for those files."""
        metadata = get_encoder_metadata(lines_df.sparkSession, config)
        ensure_manifest_matches(
            f"{self.path}/{_MANIFEST}", metadata, may_change=not self.records.exists()
        )
        lines_df = lines_df.select("file_name", "line_no", "line_text")
        embedded_df = embed_documents(
            layout.records(lines_df).withColumnRenamed("genre", "label"), config
        )
        # Add a marker row (null `line_no`) per file, so old rows are cleared even if it has no new ones.
        markers_df = (
            lines_df.filter(F.col("line_no") == 1)
            .select("file_name")
            .repartition("file_name")
        )
        for table, df in [
            (self.quarantine, layout.malformed(lines_df)),
            (self.records, embedded_df),
        ]:
            table.replace(df.unionByName(markers_df, allowMissingColumns=True))

    def read(self) -> DataFrame:
        return self.records.read().filter(F.col("line_no").isNotNull())

    def malformed(self) -> DataFrame:
        return self.quarantine.read().filter(F.col("line_no").isNotNull())


class DocumentEmbeddingTable:
    """Document embeddings maintained from a change feed of upserts and deletes.

    The latest revision by `revised_at`, then `revision_id`, is kept regardless of arrival order.
    Deleted documents remain as tombstones, so a late-arriving older update cannot restore them.

    The table is bucketed by `doc_id`. `buckets` is fixed at creation; aim for a few gigabytes per bucket.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self._manifest = f"{storage.qualify_path(path)}/{_MANIFEST}"
        buckets = (read_manifest(self._manifest) or {}).get("buckets", buckets)
        self.stored = KeyedTable(
            spark, path, "doc_id", patch_cols=[*_RECENCY_COLS, "label"], buckets=buckets
        )

    def create(self, documents_df: DataFrame, config: EncoderConfig) -> None:
        """Create the table from `doc_id`, `genre` and `summary`. Any revision supersedes these initial rows."""
        if self.stored.exists():
            raise FileExistsError(
                "The table exists already; merge revisions into it instead."
            )
        revision_defaults = {
            "revised_at": F.lit(None).cast("timestamp_ntz"),
            "revision_id": F.lit(None).cast("long"),
            "deleted": F.lit(False),
        }
        self._store(
            _to_table_rows(documents_df.withColumns(revision_defaults)),
            documents_df.count(),
            config,
        )

    def merge(self, revisions_df: DataFrame, config: EncoderConfig) -> None:
        """Upsert a batch of revisions. Merges are idempotent and independent of batch order.

        Only revisions newer than the stored row are written, and only those with changed text are
        encoded. Only the affected buckets are scanned, and no stored text or vector is read.
        """
        changes_df, metrics = checkpoint_with_metrics(
            _to_table_rows(_get_latest_revisions(revisions_df))
        )
        if self.stored.exists():
            changes_df = _select_newer_rows(
                changes_df, metrics["count"], self.stored.read_keys(changes_df)
            )
        self._store(changes_df, metrics["count"], config)

    def read(self, include_removed: bool = False) -> DataFrame:
        df = self.stored.read().drop(_DIGEST_COL)
        return df if include_removed else df.filter(~F.col("deleted"))

    def _store(self, df: DataFrame, row_count: int, config: EncoderConfig) -> None:
        metadata = {
            "buckets": self.stored.buckets,
            **get_encoder_metadata(df.sparkSession, config),
        }
        ensure_manifest_matches(
            self._manifest, metadata, may_change=not self.stored.exists()
        )
        partitioned_df = self.stored.deal(
            df, estimate_task_count(df.sparkSession, row_count)
        )
        self.stored.replace(
            partitioned_df.withColumn(EMBEDDING, text_embedding("summary", config))
        )


def _to_table_rows(revisions_df: DataFrame) -> DataFrame:
    label, summary = (
        F.when(~F.col("deleted"), F.col(name)) for name in ("genre", "summary")
    )
    return revisions_df.select(
        "doc_id",
        F.col("revised_at").cast("timestamp_ntz"),
        "revision_id",
        "deleted",
        label.alias("label"),
        summary.alias("summary"),
        content_digest(summary).alias(_DIGEST_COL),
        F.lit(False).alias(PATCH_COL),
    )


def _get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest revision of each document.

    Uses an aggregation rather than a window, so frequently edited documents are reduced before the shuffle.
    """
    latest = F.max_by(
        F.struct(*_RECENCY_COLS, "deleted", "genre", "summary"), F.struct(_RECENCY_COLS)
    )
    return (
        revisions_df.groupBy("doc_id")
        .agg(latest.alias("_latest"))
        .select("doc_id", "_latest.*")
    )


def _select_newer_rows(
    changes_df: DataFrame, row_count: int, stored_df: DataFrame
) -> DataFrame:
    """Return rows that are new or newer than the stored version, marking those with unchanged text as patches."""
    recency = F.struct(_RECENCY_COLS)
    content = F.struct("deleted", _DIGEST_COL)
    existing_df = stored_df.select(
        "doc_id", recency.alias("_old_recency"), content.alias("_old_content")
    )
    is_text_unchanged = content.eqNullSafe(F.col("_old_content"))
    return (
        changes_df.join(
            broadcast_if_small(
                existing_df, row_count, row_count * _RECENCY_AND_DIGEST_BYTES
            ),
            "doc_id",
            "left",
        )
        .filter(
            F.col("_old_recency.revision_id").isNull()
            | (recency > F.col("_old_recency"))
        )
        .withColumns(
            {
                PATCH_COL: is_text_unchanged,
                "summary": F.when(~is_text_unchanged, F.col("summary")),
            }
        )
        .select(changes_df.columns)
    )
