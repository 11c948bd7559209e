"""Structured Streaming jobs that incrementally update the products as data arrives."""
