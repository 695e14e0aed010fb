"""Models trained on the fact table: segmentation, churn, demand, lifetime value and anomalies."""
