"""Long-running jobs. Each takes its input streams and resumes from its checkpoint and state."""
