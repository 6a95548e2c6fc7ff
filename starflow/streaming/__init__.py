"""Structured Streaming: landing reader, schema handling and the bronze/silver/gold path."""
