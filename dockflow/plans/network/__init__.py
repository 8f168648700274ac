"""Graph analysis of the ride and road networks."""
