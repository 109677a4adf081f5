"""Classification, clustering, dimensionality reduction and similarity search on embeddings."""
