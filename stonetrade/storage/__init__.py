"""Storage for bronze batches, published tables and the session's shared scratch space."""
