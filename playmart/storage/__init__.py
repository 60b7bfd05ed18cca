"""Storage layer: warehouse tables and scratch space on shared storage."""
