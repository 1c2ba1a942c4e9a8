"""Column functions for paths, sizes, timestamps and checksums. All run natively in the JVM."""
