"""DataFrame-to-DataFrame operators: fitting, lookups, pooling and metrics."""
