"""Queries that build and maintain embedding tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.cluster import create_scratch_dir
from embedmill.plans.embedding_tables import DocumentEmbeddingTable, LineEmbeddingTable
from embedmill.queries.film_data import FilmData
from embedmill.schemas import EMBEDDING


def text_to_embedding_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store an embedding for every corpus line, reload the file with the most lines, and return the table."""
    data = FilmData(spark, data_dir)
    table = LineEmbeddingTable(
        spark, output or create_scratch_dir(spark, "line-embeddings")
    )
    lines = data.lines(heavy_work=True)
    config = data.encoder("base")
    table.load(lines, config)
    line_counts = data.lines().groupBy("file_name").count()
    if longest_file := line_counts.orderBy(F.desc("count"), "file_name").first():
        table.load(lines.filter(F.col("file_name") == longest_file.file_name), config)
    return table.read().select(
        "file_name", "line_no", "label", "summary_num_sentences", EMBEDDING
    )


def upsert_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the catalogue's embeddings, upsert revisions in monthly batches, and return the table."""
    data = FilmData(spark, data_dir)
    table = DocumentEmbeddingTable(
        spark, output or create_scratch_dir(spark, "film-embeddings")
    )
    config = data.encoder("base")
    table.create(data.spread_table("film_summaries"), config)
    revisions = data.table("summary_revisions")
    month = F.trunc(F.col("received_at").cast("date"), "month")
    for (month_start,) in sorted(revisions.select(month).distinct().collect()):
        table.merge(revisions.filter(month == month_start), config)
    return table.read().select("doc_id", "revision_id", "label", "summary", EMBEDDING)
