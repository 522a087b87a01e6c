"""Column expressions. They use only built-in functions (no Python UDFs), so data stays in the JVM."""
