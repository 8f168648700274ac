"""Station dictionary and proximity analysis."""
