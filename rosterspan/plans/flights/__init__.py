"""Flight assignments: flight lists per trip and person, and crew groups connected by shared flights."""
