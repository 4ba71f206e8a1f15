"""DataFrame-to-DataFrame building blocks of the statistics jobs."""
