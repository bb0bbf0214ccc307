"""The three standard reports, the dashboard, and additional fraud analyses."""
