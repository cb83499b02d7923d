"""Statistical and machine learning models for trajectories and summaries."""
