"""Models trained on the fact data: churn prediction, anomaly detection and user segmentation."""
