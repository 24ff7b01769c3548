"""Models, metrics and attributions of price direction, on Spark ML."""
