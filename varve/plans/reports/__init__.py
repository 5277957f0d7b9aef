"""Reports built from the warehouse tables, without rereading the raw sources."""
