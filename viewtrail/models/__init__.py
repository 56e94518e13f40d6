"""Models trained on the event log: clustering, churn, recommendations, load forecasting and anomaly detection."""
