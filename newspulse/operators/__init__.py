"""DataFrame-to-DataFrame building blocks; keys and column names are parameters."""
