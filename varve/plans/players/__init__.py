"""Basketball seasons, modelled as a cumulative players table."""
