"""Column-expression builders shared by the operators (no UDFs)."""
