"""The split as Structured Streaming jobs: commit-after-write, exactly-once files, bounded de-duplication."""
