"""Column expressions: wall-clock dates, category keys and JSON document fields."""

from marketlens.functions import dates, json, keys

__all__ = ["dates", "json", "keys"]
