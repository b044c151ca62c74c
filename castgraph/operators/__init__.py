"""DataFrame operators: ingestion rules, normalisation, graph upserts, traversal, vectors, results."""
