"""Models trained on the fact table: segments, recommendations, forecasts and anomaly scores."""
