"""Structured Streaming jobs.

Every ``start_...`` function returns a running query. With a trigger ``interval`` it runs until
stopped; without one it processes all available data and terminates. When restarted from the same
checkpoint directory, it resumes without losing or duplicating output.
"""
