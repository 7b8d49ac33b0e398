"""Data sources and sinks: schema definitions, named inputs and persisted tables."""
