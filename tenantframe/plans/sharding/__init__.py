"""Shard placement for tenants and their rows."""
