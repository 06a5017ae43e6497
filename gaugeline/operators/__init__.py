"""DataFrame transformations, also applied to each micro-batch by the streaming jobs."""
