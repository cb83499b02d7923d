"""Column expressions shared by the batch and streaming jobs. None of them triggers an action."""
