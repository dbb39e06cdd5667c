"""Column-expression builders. Each returns a ``Column`` made of built-in Spark expressions."""
