"""Models trained on historical data: iterative fitting, forecasting and clustering."""
