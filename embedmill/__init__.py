"""Turn labelled text into sentence embeddings and TFRecord training sets with Spark."""

__version__ = "0.1.0"
