"""Models trained on sales data: fraud risk, customer segments, categories and forecasts."""
