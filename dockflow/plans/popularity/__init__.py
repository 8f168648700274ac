"""Path and station popularity."""
