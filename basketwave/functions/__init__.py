"""Pure functions that build column expressions, all evaluated natively in the JVM."""
