"""Output storage: catalog layers, tables with partition-level updates, and shared scratch space."""
