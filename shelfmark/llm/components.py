"""Connected components, shared with the rest of the library."""

from shelfmark.operators.components import components

__all__ = ["components"]
