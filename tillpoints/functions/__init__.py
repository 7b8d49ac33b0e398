"""Column expressions for codes, dates and exact money arithmetic. All run natively in the JVM."""
