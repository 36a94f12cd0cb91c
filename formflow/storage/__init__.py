"""Storage layer: the warehouse, scratch space and external sinks."""
