"""Health checks for the message log. Duplicate records are counted once unless noted otherwise."""
