"""Column expressions for bibliographic text. All of them run inside the JVM."""
