"""Serving layer: SQL requests, dashboards and the request log."""
