"""Customer and item prediction models, each trained only on data available at a cutoff date."""
