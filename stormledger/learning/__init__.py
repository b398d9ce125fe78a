"""Models trained on the cluster from historical forecasts."""
