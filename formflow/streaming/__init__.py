"""Structured Streaming versions of the jobs, which can be stopped and resumed at any point."""
