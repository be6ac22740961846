"""Column expressions for parsing PGN text. All of them run in the JVM."""
