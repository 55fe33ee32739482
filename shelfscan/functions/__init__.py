"""Column functions (native Spark expressions) and the per-page markup helper."""
