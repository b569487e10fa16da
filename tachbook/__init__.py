"""Flight-hour accounting and table-ready notifications for an aircraft fleet, on Spark."""

__version__ = "0.1.0"
