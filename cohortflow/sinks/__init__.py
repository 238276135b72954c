"""Writers for targets, archives and partitioned shard tables."""
