"""Usage, noisy neighbours and rate limits."""
