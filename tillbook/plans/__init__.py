"""Multi-step jobs that publish their results and are safe to rerun."""
