"""DataFrame-to-DataFrame operators over clean order lines and derived tables."""
