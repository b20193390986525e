"""Structured Streaming jobs over landed feed files: exactly-once tick landing,
hourly state and reports kept current as files arrive, and per-file counts."""
