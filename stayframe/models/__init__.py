"""The ten relations of the warehouse, from the raw feeds to the three reports."""
