"""Column functions: templates, vector text parsing, vector measures, pooling."""
