"""Read and write tables and files on any file system accessible to Spark."""
