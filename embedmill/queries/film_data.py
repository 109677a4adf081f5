"""Load film tables and models from a directory where each is stored as `<name>.parquet`."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.functions.fields import without_carriage_return
from embedmill.models import EncoderConfig, PieceSumEncoder, Vocabulary
from embedmill.operators.parsing import TextLayout
from embedmill.schemas import REVISION_SCHEMA, SENTENCE_VECTOR_SCHEMA, TRAINING_SCHEMA
from embedmill.sources.parquet import read_balanced
from embedmill.sources.runs import SUFFIX
from embedmill.sources.shards import shards_in_table

SCHEMAS = {
    "corpus_lines": "file_name string, line_no long, line_text string, landed_at timestamp_ntz",
    "film_summaries": "doc_id long, movie string, genre string, summary string",
    "summary_revisions": REVISION_SCHEMA,
    "sentence_tokens": "doc_id long, sent_idx int, token_ids array<int>",
    "sentence_vectors": SENTENCE_VECTOR_SCHEMA,
    "embedded_summaries": f"doc_id long, {TRAINING_SCHEMA}",
    "record_shards": "file_name string, modified_at timestamp_ntz, file_bytes binary",
    "search_phrases": "phrase_id long, phrase string",
    "documents": "doc_id long, text string, lang string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
MODEL_WIDTHS = {"base": 768, "small": 64}
STORED_WIDTH = 64
_LINES_PER_BLOCK = 200


@dataclass(frozen=True)
class FilmData:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def spread_table(self, name: str, *partition_cols: Column | str) -> DataFrame:
        """Read a table for expensive per-row work, partitioned across all cores even if it is small."""
        return read_balanced(
            self.spark, self.path(name), SCHEMAS[name], *partition_cols
        )

    def lines(self, heavy_work: bool = False) -> DataFrame:
        """Return the raw corpus in the text reader's schema: `file_name`, `line_no` and `line_text`."""
        partition_cols = ["file_name", F.floor(F.col("line_no") / _LINES_PER_BLOCK)]
        df = (
            self.spread_table("corpus_lines", *partition_cols)
            if heavy_work
            else self.table("corpus_lines")
        )
        line_text = without_carriage_return(F.col("line_text"))
        return df.select("file_name", "line_no", line_text.alias("line_text"))

    def corpus_records(self) -> DataFrame:
        """Parse the raw corpus into records with `label` and `summary`, as a run would."""
        return (
            TextLayout()
            .records(self.lines(heavy_work=True))
            .withColumnRenamed("genre", "label")
        )

    def films(self) -> DataFrame:
        """Return the catalogue with `genre` renamed to `label`, ready to be tokenized or embedded."""
        return self.spread_table("film_summaries").withColumnRenamed("genre", "label")

    def shards(self, suffix: str = SUFFIX) -> DataFrame:
        """Return the shard files written by previous runs."""
        return shards_in_table(self.spread_table("record_shards"), suffix)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.load(self.path("wordpiece_vocab"))

    def encoder(self, model_name: str, **settings) -> EncoderConfig:
        """Build an `EncoderConfig` for a model in the weights table, with any extra `settings`."""
        model = PieceSumEncoder.from_table(self.path("encoder_weights"), model_name)
        width = MODEL_WIDTHS[model_name]
        return EncoderConfig(model, self.vocabulary, width, name=model_name, **settings)
