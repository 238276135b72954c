"""Reports over the attribution, revenue and vendor tables."""
