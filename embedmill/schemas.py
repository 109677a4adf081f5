"""Schemas for training records and the feeds that jobs consume."""

EMBEDDING = "summary_average_embeddings"
FEATURES = ["summary", "label", EMBEDDING]
TEXT_SCHEMA = "summary string, label string"
TRAINING_SCHEMA = f"{TEXT_SCHEMA}, {EMBEDDING} array<float>"

REVISION_SCHEMA = (
    "revision_id long, doc_id long, revised_at timestamp_ntz, received_at timestamp_ntz, "
    "deleted boolean, genre string, summary string"
)
SENTENCE_VECTOR_SCHEMA = (
    "doc_id long, sent_idx int, encoded_at timestamp_ntz, pooled_output array<float>"
)
