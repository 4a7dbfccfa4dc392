"""Reports on stored clicks and web requests. Each takes and returns DataFrames."""
