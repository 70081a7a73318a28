"""Market price summaries, panels, time series and indices."""
