"""Command-line interface: run `python -m embedmill COMMAND`, or `spark-submit` with `embedmill/__main__.py`."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill import storage
from embedmill.cluster import checkpoint, create_scratch_dir
from embedmill.functions.embeddings import text_embedding
from embedmill.functions.fields import DELIMITER
from embedmill.functions.sentences import Abbreviations, parse_prefixes
from embedmill.learning.search import search_texts
from embedmill.models import EncoderConfig, OnnxEncoder, PieceSumEncoder, Vocabulary
from embedmill.models.encoder import CHUNK_SIZE, EncoderLoader, get_max_seq_len
from embedmill.models.saved_model import GRAPH_FILE, SavedModelEncoder
from embedmill.operators.parsing import TextLayout
from embedmill.operators.sharding import RECORDS_PER_SHARD
from embedmill.plans.compaction import RECORDS_PER_COMPACT_SHARD, compact_tfrecords
from embedmill.plans.embedding_tables import BUCKETS
from embedmill.plans.pruning import prune_stale_records
from embedmill.plans.recovery import recover_embeddings
from embedmill.plans.training_set import (
    reembed_tfrecords,
    table_to_tfrecords,
    text_to_tfrecords,
)
from embedmill.reports.cost import estimate_run_size
from embedmill.reports.lines import INVALID_LINE_CLASSES, validate_files
from embedmill.reports.shards import VALID_STATUSES, audit_runs, audit_shards
from embedmill.sources.runs import Run
from embedmill.sources.shards import shards_in_folder
from embedmill.sources.text import read_numbered_lines
from embedmill.streaming.feeds import Feed
from embedmill.streaming.tables import stream_upsert_embeddings
from embedmill.streaming.training_set import stream_text_to_tfrecords

logger = logging.getLogger(__name__)

_PREVIEW_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status. Cluster settings come from `spark-submit`."""
    options = _build_parser().parse_args(argv)
    spark = (
        spark
        or SparkSession.builder.appName(f"embedmill {options.command}").getOrCreate()
    )
    return options.action(spark, options) or 0


def run_cli() -> None:
    """Run `main` with progress logging, reporting invalid arguments as a one-line error."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        sys.exit(main())
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        logger.error("embedmill: %s", error)
        sys.exit(2)


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Embed delimited text files and write them as a TFRecord training set."""
    config = _build_encoder_config(spark, options)
    run = _build_run(options)
    n_shards = text_to_tfrecords(
        spark,
        options.input,
        run,
        config,
        _quarantine_path(options),
        _build_text_layout(options),
    )
    logger.info("Run %s is complete with %d shards", run.stamp, n_shards)


def export_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Embed a text column of a Parquet table and write it as a TFRecord training set."""
    input_df = spark.read.parquet(options.input)
    config = _build_encoder_config(spark, options)
    run = _build_run(options)
    n_shards = table_to_tfrecords(
        input_df, run, config, options.text_column, options.label_column, options.key
    )
    logger.info("Run %s is complete with %d shards", run.stamp, n_shards)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Embed text files as they land in a folder and append them to a training set."""
    stream_text_to_tfrecords(
        spark,
        _build_stream_config(options),
        options.output,
        _build_encoder_config(spark, options),
        _quarantine_path(options),
        _build_text_layout(options),
        options.records_per_shard,
    ).awaitTermination()


def upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge Parquet files of updates and deletes into an embedding table as they land in a folder."""
    config = _build_encoder_config(spark, options)
    stream_upsert_embeddings(
        spark, _build_stream_config(options), options.table, config, options.buckets
    ).awaitTermination()


def reembed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write an existing training set again with another encoder."""
    config = _build_encoder_config(spark, options)
    run = _build_run(options)
    n_shards = reembed_tfrecords(
        shards_in_folder(spark, options.input), run, config, _quarantine_path(options)
    )
    logger.info("Run %s is complete with %d shards", run.stamp, n_shards)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite every run in a folder as fewer, larger shards."""
    report_df = compact_tfrecords(
        spark,
        options.input,
        options.output,
        _quarantine_path(options),
        options.records_per_shard,
    )
    _write_report(checkpoint(report_df).orderBy("run_stamp"), options)


def prune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove training set records that match no current document, rewriting the shards in place."""
    catalogue_df = spark.read.parquet(options.catalogue)
    revisions_df = spark.read.parquet(options.revisions) if options.revisions else None
    quarantine_path = (
        options.quarantine or f"{options.input}/_quarantine/{options.command}"
    )
    report_df = prune_stale_records(
        spark,
        options.input,
        catalogue_df,
        quarantine_path,
        revisions_df,
        options.dry_run,
    )
    _write_report(report_df.orderBy("file_name"), options)


def recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild a catalogue's embedding table from a training set, without running the encoder."""
    catalogue_df = spark.read.parquet(options.catalogue)
    shards = shards_in_folder(spark, options.input)
    embeddings_df = recover_embeddings(
        catalogue_df, shards, options.width, options.table
    )
    embeddings_df.agg(
        F.count("*").alias("n_documents"), F.count("file_name").alias("n_recovered")
    ).show()


def search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find the documents most similar to each query phrase in a Parquet table of doc_id and summary."""
    phrases_df = spark.createDataFrame(
        list(enumerate(options.phrase)), "phrase_id long, phrase string"
    )
    hits_df = search_texts(
        spark.read.parquet(options.input),
        phrases_df,
        _build_encoder_config(spark, options),
        options.hits,
    )
    _write_report(
        checkpoint(phrases_df.join(hits_df, "phrase_id")).orderBy(
            "phrase_id", "hit_rank"
        ),
        options,
    )


def validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate text files before a run. The exit status is 1 if any line would be dropped or misparsed."""
    lines_df = read_numbered_lines(spark, options.input).rows
    report_df = checkpoint(
        validate_files(lines_df, options.quarantine, options.delimiter)
    )
    n_errors = sum(F.col(f"n_{name}") for name in INVALID_LINE_CLASSES) + F.col(
        "first_line_is_record"
    ).cast("int")
    _write_report(report_df.orderBy(n_errors.desc(), "file_name"), options)
    return 0 if report_df.filter(n_errors > 0).isEmpty() else 1


def estimate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Estimate the size of an export without running it."""
    lines_df = read_numbered_lines(spark, options.input).rows
    vocabulary = Vocabulary.load(options.vocabulary)
    settings = {
        "max_seq_len": _resolve_max_seq_len(options),
        "abbreviations": _load_abbreviations(options),
    }
    estimate_run_size(
        lines_df, vocabulary, _build_text_layout(options), **settings
    ).show()


def audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Verify every run in a folder. The exit status is 1 if no run is found, or a shard is missing or invalid."""
    shards = shards_in_folder(spark, options.input)
    if options.per_shard:
        report_df = audit_shards(shards).withColumn(
            "is_sound", F.col("status").isin(VALID_STATUSES)
        )
    else:
        report_df = audit_runs(shards)
    report_df = checkpoint(report_df)
    _write_report(
        report_df.orderBy("is_sound", "run_stamp", *["shard_id"] * options.per_shard),
        options,
    )
    return 0 if report_df.agg(F.bool_and("is_sound")).first()[0] else 1


def _write_report(report_df: DataFrame, options: argparse.Namespace) -> None:
    """Write the full report as JSON Lines and print a preview."""
    report_dir = (
        options.report
        or f"{create_scratch_dir(report_df.sparkSession, options.command)}/report"
    )
    report_df.write.json(report_dir, ignoreNullFields=False)
    report_df.show(_PREVIEW_ROWS, truncate=60)
    print(f"The whole report is in {report_dir}")


def _build_encoder_config(
    spark: SparkSession, options: argparse.Namespace
) -> EncoderConfig:
    """Build the encoder config and smoke-test it in one task, so a bad model fails before any input is read."""
    config = EncoderConfig(
        _build_encoder_loader(options),
        Vocabulary.load(options.vocabulary),
        options.width,
        _resolve_max_seq_len(options),
        options.chunk_size,
        name=options.model_name,
        **_load_abbreviations(options)._asdict(),
    )
    spark.range(1, numPartitions=1).select(
        text_embedding(F.lit("A test."), config)
    ).first()
    return config


def _resolve_max_seq_len(options: argparse.Namespace) -> int:
    return options.max_seq_len or get_max_seq_len(options.vocabulary)


def _load_abbreviations(options: argparse.Namespace) -> Abbreviations:
    if options.prefixes is None:
        return Abbreviations()
    return parse_prefixes(
        storage.read_bytes(storage.qualify_path(options.prefixes)).decode()
    )


def _build_encoder_loader(options: argparse.Namespace) -> EncoderLoader:
    if options.encoder.endswith(".onnx"):
        return OnnxEncoder.from_file(options.encoder, options.output_name)
    if storage.is_file(f"{storage.qualify_path(options.encoder)}/{GRAPH_FILE}"):
        return SavedModelEncoder.from_folder(options.encoder, options.output_name)
    return PieceSumEncoder.from_table(options.encoder, options.model_name)


def _build_run(options: argparse.Namespace) -> Run:
    run = Run.at(options.output, options.run_stamp, options.records_per_shard)
    logger.info("If this run stops, finish it with --run-stamp %s", run.stamp)
    return run


def _build_text_layout(options: argparse.Namespace) -> TextLayout:
    return TextLayout(options.skip_header_lines, options.delimiter)


def _build_stream_config(options: argparse.Namespace) -> Feed:
    return Feed(
        options.input,
        options.checkpoint,
        options.interval,
        options.max_files_per_trigger,
    )


def _quarantine_path(options: argparse.Namespace) -> str:
    return options.quarantine or f"{options.output}/_quarantine/{options.command}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="embedmill")
    subparsers = parser.add_subparsers(dest="command", required=True)
    embedding_groups = [_output_options, _tokenizer_options, _encoder_options]
    option_groups = {
        export: [*embedding_groups, _layout_options, _restart_options],
        export_table: [*embedding_groups, _column_options, _restart_options],
        stream: [*embedding_groups, _layout_options, _feed_options],
        upsert: [_table_options, _tokenizer_options, _encoder_options, _feed_options],
        reembed: [*embedding_groups, _restart_options],
        compact: [_output_options, _report_options],
        prune: [_catalogue_options, _pruning_options, _report_options],
        recover: [_catalogue_options, _recovery_options],
        search: [
            _search_options,
            _tokenizer_options,
            _encoder_options,
            _report_options,
        ],
        validate: [_validation_options, _report_options],
        estimate: [_layout_options, _tokenizer_options],
        audit: [_audit_options, _report_options],
    }
    for action, groups in option_groups.items():
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument("--input", required=True, help="file or folder to read")
        for add_options in groups:
            add_options(subparser.add_argument)
        subparser.set_defaults(action=action)
    subparsers.choices["compact"].set_defaults(
        records_per_shard=RECORDS_PER_COMPACT_SHARD
    )
    return parser


def _output_options(add) -> None:
    add("--output", required=True, help="folder for the shards")
    add(
        "--quarantine",
        help="folder for rejected input, if not _quarantine inside the output",
    )
    add(
        "--records-per-shard",
        type=int,
        default=RECORDS_PER_SHARD,
        help="average size of a shard",
    )


def _table_options(add) -> None:
    add("--table", required=True, help="folder of the embedding table")
    add(
        "--buckets",
        type=int,
        default=BUCKETS,
        help="parts that a new table is divided into",
    )


def _catalogue_options(add) -> None:
    add("--catalogue", required=True, help="Parquet table of doc_id, genre and summary")


def _pruning_options(add) -> None:
    add(
        "--revisions",
        help="Parquet table of edits and removals that the catalogue does not show yet",
    )
    add(
        "--quarantine",
        help="folder for damaged bytes, if not _quarantine inside the input",
    )
    add(
        "--dry-run",
        action="store_true",
        help="report what would go, and change nothing",
    )


def _audit_options(add) -> None:
    add(
        "--per-shard",
        action="store_true",
        help="report every shard's status instead of lists per run",
    )


def _recovery_options(add) -> None:
    add("--table", required=True, help="new folder for the embeddings")
    add("--width", type=int, default=768, help="length of the vectors to recover")


def _search_options(add) -> None:
    add("--phrase", required=True, nargs="+", help="what to look for")
    add("--hits", type=int, default=10, help="documents per phrase")


def _report_options(add) -> None:
    add(
        "--report",
        help="new folder for the whole report, if not one in the shared folder",
    )


def _column_options(add) -> None:
    add("--text-column", default="summary", help="column to embed")
    add("--label-column", default="genre", help="column to write as the label")
    add(
        "--key",
        nargs="+",
        help="columns that identify a row; needed to finish a stopped run",
    )


def _validation_options(add) -> None:
    add("--quarantine", required=True, help="folder for the faulty lines")
    add("--delimiter", default=DELIMITER, help="separator of the fields of a line")


def _restart_options(add) -> None:
    add(
        "--run-stamp",
        help="yymmdd-HHMMSS of a run to finish; a new run takes the UTC time",
    )


def _layout_options(add) -> None:
    add("--delimiter", default=DELIMITER, help="separator of the fields of a line")
    add(
        "--skip-header-lines",
        type=int,
        default=1,
        help="lines to skip at the top of each file",
    )


def _tokenizer_options(add) -> None:
    add(
        "--vocabulary",
        required=True,
        help="a tokenizer's folder, an uncased vocab.txt or a Parquet table",
    )
    add(
        "--max-seq-len",
        type=int,
        help="longest encoder input in tokens, if not the tokenizer's or 512",
    )
    add("--prefixes", help="file of abbreviations that end no sentence, one per line")


def _encoder_options(add) -> None:
    add(
        "--encoder",
        required=True,
        help="an .onnx file, a SavedModel folder or a Parquet table of weights",
    )
    add(
        "--output-name",
        default="pooled_output",
        help="which output of an ONNX model or SavedModel to keep",
    )
    add(
        "--model-name",
        default="base",
        help="the model's name, which also selects it in a weights table",
    )
    add("--width", type=int, default=768, help="length of the encoder's vectors")
    add(
        "--chunk-size",
        type=int,
        default=CHUNK_SIZE,
        help="most sentences per encoder call",
    )


def _feed_options(add) -> None:
    add("--checkpoint", required=True, help="shared folder for the stream's progress")
    add("--interval", help="keep running and look this often, such as '1 minute'")
    add("--max-files-per-trigger", type=int, help="most files in one micro-batch")
