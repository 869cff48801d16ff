"""Reports on stored records: measures grouped by any attributes, and standard cost analyses."""
