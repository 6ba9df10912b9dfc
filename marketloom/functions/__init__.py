"""Column expressions. All are compositions of Spark's built-in functions and run inside the JVM."""
