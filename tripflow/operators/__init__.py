"""DataFrame -> DataFrame operators of the flow jobs."""
