"""Models trained on historical bookings: suggestions, forecasting and anomaly detection."""
