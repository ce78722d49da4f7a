"""Column expressions that run in the JVM and return null for malformed values instead of raising an error."""
