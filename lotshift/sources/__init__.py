"""Readers for the panel, its update deliveries and the zone layer; table sinks."""
