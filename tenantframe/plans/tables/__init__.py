"""Building, loading, copying and profiling tables."""
