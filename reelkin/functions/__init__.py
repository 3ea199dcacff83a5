"""Column expressions composed of Spark built-ins and evaluated entirely in the JVM."""
