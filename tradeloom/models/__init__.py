"""Models fitted to trade data: price ranges, baselines, forecasts, tiers and segments."""
