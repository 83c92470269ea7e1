"""Read input tables and store results on any file system that Spark can write to."""
