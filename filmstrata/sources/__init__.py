"""Data sources and storage: schemas, files and persisted tables."""
