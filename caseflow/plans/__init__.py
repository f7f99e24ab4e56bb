"""Reports and whole jobs over the warehouse tables."""
