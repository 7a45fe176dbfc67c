"""Reading and writing the shared table under row-level security."""
