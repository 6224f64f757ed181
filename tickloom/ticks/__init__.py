"""Reports on the tick archive: duplicates, latency, late arrivals, outages and prices."""
