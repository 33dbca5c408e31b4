"""Column expressions. Unless documented otherwise, all run in the JVM and return null for null input."""
