"""Box score records, modelled as a deduplicated, typed fact table."""
