"""Motor-racing analytics on Spark: cleaning, pre-race features, reports and forecasts."""

__version__ = "0.1.0"
