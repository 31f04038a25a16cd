"""Random forests for podium, points and finishing position: training, tuning and persistence."""
