"""Column -> Column helpers built from Spark's built-in expressions."""

from careweave.functions.parse import parse_symptoms, to_number
from careweave.functions.scores import argmax, sigmoid, softmax, top_k
from careweave.functions.text import clean_id, clean_text, is_routine, null_spellings, strip_ws

__all__ = [
    "argmax",
    "clean_id",
    "clean_text",
    "is_routine",
    "null_spellings",
    "parse_symptoms",
    "sigmoid",
    "softmax",
    "strip_ws",
    "to_number",
    "top_k",
]
