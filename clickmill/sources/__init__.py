"""Data sources: topics, recorded tables, the URL lookup table, and replays of recorded data."""
