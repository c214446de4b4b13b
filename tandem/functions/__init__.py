"""Column expressions shared by the operators: byte codecs, key parsing, result text."""

from tandem.functions.codec import (
    compose_left_key,
    decode_error,
    foreign_key,
    has_foreign_key,
    int32_from_bytes,
    int32_to_bytes,
    key_id,
    result_text,
    utf8_bytes,
    utf8_text,
    wrap_int32,
)

__all__ = [
    "compose_left_key",
    "decode_error",
    "foreign_key",
    "has_foreign_key",
    "int32_from_bytes",
    "int32_to_bytes",
    "key_id",
    "result_text",
    "utf8_bytes",
    "utf8_text",
    "wrap_int32",
]
