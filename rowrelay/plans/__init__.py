"""Restartable jobs that combine operators with stored tables."""
