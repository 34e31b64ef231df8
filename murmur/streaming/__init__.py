"""Structured Streaming jobs over the post stream: publish, score, fan out, dedup and monitor."""
