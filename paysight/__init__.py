"""paysight: payments analytics, assistant-log jobs and result scoring on Spark."""

__version__ = "0.1.0"
