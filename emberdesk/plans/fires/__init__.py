"""Reports, maps, exports and models built on the stored hotspot table."""
