"""DataFrame transformations that make up an embedding job."""
