"""Storage layer: tables with atomic commits, and scratch space that survives executor loss."""
