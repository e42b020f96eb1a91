"""Disaster-response messages: ETL of packed labels, text features, label statistics."""
