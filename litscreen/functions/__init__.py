"""Column expressions used across the package (JVM-side, no UDFs)."""
