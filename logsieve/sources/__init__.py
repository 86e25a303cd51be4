"""Sources: message topics (Parquet or Kafka), consumer-group subscriptions and log-file lines."""
