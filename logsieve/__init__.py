"""logsieve: split raw JSON app logs into analysis-ready tables with PySpark."""
