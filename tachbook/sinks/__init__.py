"""Sinks for storing tables, publishing results with completion markers, and delivering messages."""
