"""Table-to-table operators over statements, the registry, the portal and the request log."""
