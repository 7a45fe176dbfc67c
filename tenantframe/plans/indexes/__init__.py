"""Validation of each shard's catalog against the desired state."""
