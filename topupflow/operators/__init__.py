"""DataFrame-to-DataFrame building blocks, one module per job family."""
