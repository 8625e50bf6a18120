"""Reports and models on demand, supply, stock, coverage and the centre directory."""
