"""Column-level standardization functions (JVM-side expressions)."""
