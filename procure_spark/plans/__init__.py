"""Multi-step jobs that move data from the source through bronze into silver."""
