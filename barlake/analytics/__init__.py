"""Market analytics on top of the bars, features, ranking and alerts."""
