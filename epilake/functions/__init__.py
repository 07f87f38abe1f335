"""Column expressions for cleaning, parsing and formatting values and computing rates. All run in the JVM."""
