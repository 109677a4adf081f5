"""From texts to sentences and tokens. Columns that an operator does not name pass through."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from embedmill.functions.sentences import (
    NUMERIC_PREFIXES,
    PREFIXES,
    Abbreviations,
    sentences,
)
from embedmill.functions.tokens import token_and_word_ids, token_ids_per_sentence
from embedmill.models import Vocabulary


def require_text_columns(rows: DataFrame, *names: str) -> None:
    """Reject a missing or non-text column before any job runs."""
    types = {field.name: field.dataType for field in rows.schema}
    for name in names:
        if name not in types:
            raise ValueError(f"There is no column '{name}' among {list(types)}.")
        if not isinstance(types[name], StringType):
            raise TypeError(
                f"Column '{name}' must be text, but is {types[name].simpleString()}."
            )


def split_sentences(
    documents: DataFrame,
    text_col: str = "summary",
    prefixes: Iterable[str] = PREFIXES,
    numeric_prefixes: Iterable[str] = NUMERIC_PREFIXES,
) -> DataFrame:
    """Replace each text by one row per sentence, with `sent_idx` from 0 and `sentence`."""
    require_text_columns(documents, text_col)
    numbered = F.posexplode(sentences(text_col, prefixes, numeric_prefixes))
    others = [name for name in documents.columns if name != text_col]
    return documents.select(*others, numbered.alias("sent_idx", "sentence"))


def tokenize(
    rows: DataFrame, vocabulary: Vocabulary, text_col: str = "sentence"
) -> DataFrame:
    """Add `token_ids`, `word_ids` (the word that each token belongs to) and `n_tokens`."""
    require_text_columns(rows, text_col)
    return rows.withColumn("_tokens", token_and_word_ids(text_col, vocabulary)).select(
        *rows.columns, "_tokens.*", F.array_size("_tokens.token_ids").alias("n_tokens")
    )


def document_features(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "summary",
    label_col: str = "genre",
    abbreviations: Abbreviations = Abbreviations(),
) -> DataFrame:
    """Add each text's `_tokens` per sentence, their `_token_lens` and `_num_sentences`.

    The new columns carry the text column's name as a prefix, and the label is renamed to `label`.
    """
    require_text_columns(documents, text_col)
    tokens = f"{text_col}_tokens"
    others = [name for name in documents.columns if name != label_col]
    split = sentences(text_col, *abbreviations)
    tokenized = documents.withColumn(tokens, token_ids_per_sentence(split, vocabulary))
    return tokenized.select(
        *others,
        tokens,
        F.transform(tokens, F.array_size).alias(f"{text_col}_token_lens"),
        F.array_size(tokens).alias(f"{text_col}_num_sentences"),
        F.col(label_col).alias("label"),
    )
