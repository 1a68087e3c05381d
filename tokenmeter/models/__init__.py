"""Forecasts, segments and scores learned from the request logs."""
