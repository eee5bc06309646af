"""Business rules as reusable column expressions, each defined once and evaluated in the JVM."""
