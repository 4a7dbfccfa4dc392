"""Batch jobs that write tables. Rerunning a job does not duplicate rows."""
