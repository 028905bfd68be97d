"""Column expressions for event time and event arrays. All are evaluated in the JVM."""
