"""Models trained on sales data: prices, repeat purchases, recommendations, segments, forecasts."""

from datetime import date

# By default, models are trained on sales before this date and applied to sales on or after it.
DEFAULT_CUTOFF = date(2023, 1, 1)
