"""Storage layer: input readers, the table store and shared scratch space."""
