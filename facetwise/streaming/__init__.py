"""Structured Streaming jobs that incrementally update metrics, feeds and the search index.

Each job stores its checkpoint alongside its output, so restarting it on the same directory resumes it. Without
a trigger ``interval`` a job processes all available data and stops; with one it runs continuously.
"""
