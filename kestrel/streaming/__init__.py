"""Structured Streaming analyses, their runner and the reference SQL of their
final results."""
