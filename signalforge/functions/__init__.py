"""Column expressions shared by the jobs. Everything here is a built-in Spark expression (JVM side)."""
