"""Serialize rows as training Examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from embedmill.functions.examples import check_feature_types, serialized_example


def to_examples(
    df: DataFrame, feature_cols: Sequence[str], output_col: str = "example"
) -> DataFrame:
    """Add a binary column with each row's features deterministically serialized as an Example."""
    check_feature_types(df.select(*feature_cols).schema)
    features = {name: df[name] for name in feature_cols}
    return df.withColumn(output_col, serialized_example(features))
