"""Tests for the tenantframe library."""
