"""Statistical models of tenant usage."""
