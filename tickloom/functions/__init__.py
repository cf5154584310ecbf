"""Column expressions used to build operators. All of them run natively in the JVM."""
