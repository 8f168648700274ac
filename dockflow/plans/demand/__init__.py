"""Jobs that compute pickup and drop-off demand by location and time, and derive the optimisation model inputs."""
