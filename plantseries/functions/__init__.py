"""Column expressions for text, numbers, times and names. All are evaluated in the JVM, without Python UDFs."""
