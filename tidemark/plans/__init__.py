"""Plan shapes the optimizer cannot find by itself (ordered prefixes without a single-partition exchange)."""
