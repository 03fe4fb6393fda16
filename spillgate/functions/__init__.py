"""Column expressions for JSON, headers and timestamps. All of them run in the JVM."""
