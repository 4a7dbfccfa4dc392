"""Structured Streaming jobs. Each registers its queries with a `StreamJob` and resumes from its checkpoints."""
