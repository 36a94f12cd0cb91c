"""Reports on the loaded facts and on inbox operations."""
