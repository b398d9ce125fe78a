"""Weather-risk analytics on Spark: from raw daily forecasts to scored tables, alerts and rankings."""

__version__ = "0.1.0"
