"""Session table maintenance and grant auditing."""
