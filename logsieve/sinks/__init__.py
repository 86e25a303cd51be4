"""Sinks: output topics (folders or Kafka) and the append-only offset ledger."""
