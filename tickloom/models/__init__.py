"""Models fitted to bars: market factor, volatility, direction, clustering and anomaly detection."""
