"""Bronze, silver and gold data jobs for an online marketplace, written for Spark."""

__version__ = "0.1.0"
