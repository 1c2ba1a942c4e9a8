"""Data sources: input tables, directory trees, and the state tables maintained by jobs."""
