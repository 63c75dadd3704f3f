"""Request log models: abuse scoring, segmentation, load forecasting and anomaly detection."""
