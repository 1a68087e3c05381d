"""Restartable batch jobs that read, transform and publish tables."""
