"""Continuous jobs whose sinks keep tables equal to the batch jobs over everything delivered."""
