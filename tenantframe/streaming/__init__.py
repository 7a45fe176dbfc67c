"""Structured Streaming versions of the operators that process incoming rows.

Most must stay exact with arbitrarily late or duplicated rows, which rules out watermarks. Their state is
therefore persisted in tables, where it can grow, be queried, and be processed by any number of executors.
Each table records the micro-batches applied to it, so replaying a batch after a restart is idempotent.
"""
