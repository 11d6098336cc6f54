"""Market analytics on trades, ticks and the deduplicated views in `operators.canonical`."""
