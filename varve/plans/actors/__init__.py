"""Film credits, modelled as a cumulative actors table and its SCD Type 2 history."""
