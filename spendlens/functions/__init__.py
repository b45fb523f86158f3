"""Column expressions. Arguments are column names or SQL expressions; everything runs in the JVM."""
