"""Schema-generic DataFrame -> DataFrame operators."""
