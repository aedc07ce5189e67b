"""Models trained on the audit log. Feature aggregation, training and scoring all run in Spark."""
