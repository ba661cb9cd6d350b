"""logweir: ingestion and analysis of partitioned event logs on Spark."""
