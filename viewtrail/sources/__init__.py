"""Data sources and sinks: landing directories, the data lake, warehouses and persisted tables."""
