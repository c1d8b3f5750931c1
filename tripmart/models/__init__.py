"""Models trained on trip data: prediction, forecasting, clustering and anomaly detection."""
