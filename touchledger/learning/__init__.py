"""Statistical models for channel effectiveness, customer segmentation and forecasting."""
