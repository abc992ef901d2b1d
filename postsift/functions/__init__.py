"""Column -> Column building blocks."""

from . import labels, text, vectors

__all__ = ["labels", "text", "vectors"]
