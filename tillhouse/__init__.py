"""Tillhouse is a PySpark pipeline that builds analytics tables from daily retail sales files."""

__version__ = "0.2.0"
