"""Structured Streaming versions of the cleaning jobs and the monthly KPIs."""
