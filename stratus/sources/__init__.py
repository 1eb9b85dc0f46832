"""Declared schemas, table loading, file-format round trips and sinks."""
