"""Column expressions shared by the operators."""

from driftkit.functions.names import name_key, whole_number
from driftkit.functions.sizes import row_width

__all__ = ["name_key", "whole_number", "row_width"]
