"""DataFrame transforms: deduplication, conformance and history merges."""
