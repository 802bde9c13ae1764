"""Models trained on comment and forecast data."""
