"""Structured Streaming jobs over the monthly feed and the tables they keep current."""
