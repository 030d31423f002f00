"""Ordered panel operations, donor fills and the point-in-polygon join."""
