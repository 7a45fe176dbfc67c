"""Row versions, concurrent updates and incremental extracts."""
