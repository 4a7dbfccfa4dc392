"""Models trained on traffic data. Fitted models are DataFrames, so they can be stored like any other table."""
