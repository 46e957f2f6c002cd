"""Row operators over observation DataFrames: admission, current state, anomaly events."""
