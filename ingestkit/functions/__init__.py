"""Column expressions (all built-in Spark functions, evaluated in the JVM)."""
