"""Table schemas, schema-validating readers, writers and the state store."""
