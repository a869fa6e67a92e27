"""Entity resolution, scoring and prediction. Spark aggregates responses into each model's input."""
