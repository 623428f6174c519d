"""Recruiting analytics on Spark: hiring funnels, developer scoring and resume screening."""

__version__ = "0.1.0"
