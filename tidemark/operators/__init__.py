"""Relational building blocks shared by the analyses."""

from tidemark.operators.broadcast import with_scalars
from tidemark.operators.components import connected_components
from tidemark.operators.merge import KeyedTable
from tidemark.operators.stage import materialize

__all__ = [
    "KeyedTable",
    "connected_components",
    "materialize",
    "with_scalars",
]
