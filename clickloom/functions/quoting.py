"""Quoting and escaping of identifiers and literals for SQL expressions."""

from __future__ import annotations


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(number: float) -> str:
    """Return a SQL expression for the exact double value.

    Spark parses a bare ``0.1`` as a decimal and has no literal for infinity.
    """
    return f"double('{float(number)!r}')"
