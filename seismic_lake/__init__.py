"""Spark-native pipeline and reports for seismic event feeds.

The package lands GeoJSON feed replies, flattens them into a typed event table,
keeps that table current with full and daily loads, and reports on it.  Every
step is a DataFrame transformation; nothing is collected to the driver.
"""

__all__ = ["schemas"]
