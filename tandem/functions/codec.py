"""Built-in column expressions for the wire format and the join's keys.

All of these stay inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT32_HALF = 2**31
_INT32_SPAN = 2**32

# A left key names its foreign key in the second ':'-separated field. Splitting
# drops trailing empty fields, so the field exists exactly when some character
# other than ':' follows the first run of colons ('a::b' has the empty fk '').
_HAS_FK_PATTERN = "^[^:]*:+[^:]"

# Reasons a record cannot be decoded, in the order they are tested.
NULL_KEY = "null_key"
BAD_UTF8 = "bad_utf8"
NULL_VALUE = "null_value"
BAD_LENGTH = "bad_length"
NO_FK = "no_fk"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(key) -> Column:
    """Key bytes as text, NULL when NULL or not valid UTF-8. Nothing is trimmed."""
    as_text = _col(key).cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)


def utf8_bytes(text) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(_col(text), "UTF-8")


def int32_from_bytes(value) -> Column:
    """Four big-endian bytes as a two's-complement INT; NULL unless exactly 4 bytes."""
    b = _col(value)
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= _INT32_HALF, unsigned - _INT32_SPAN).otherwise(unsigned)
    return F.when(F.length(b) == 4, signed.cast("int"))


def int32_to_bytes(value) -> Column:
    """An integer as 4 big-endian two's-complement bytes (-1 is FFFFFFFF)."""
    low32 = _col(value).cast("bigint").bitwiseAND(F.lit(_INT32_SPAN - 1))
    return F.unhex(F.lpad(F.hex(low32), 8, "0"))


def wrap_int32(total) -> Column:
    """A 64-bit total reduced to 32-bit two's-complement, as Java int arithmetic wraps."""
    return F.shiftright(F.shiftleft(_col(total).cast("bigint"), 32), 32).cast("int")


def has_foreign_key(key_text) -> Column:
    k = _col(key_text)
    # Only an empty or missing second field needs the slower pattern.
    return (F.split_part(k, F.lit(":"), F.lit(2)) != "") | k.rlike(_HAS_FK_PATTERN)


def foreign_key(key_text) -> Column:
    """Second ':' field of a left key, or NULL when the key has none."""
    k = _col(key_text)
    return F.when(has_foreign_key(k), F.split_part(k, F.lit(":"), F.lit(2)))


def key_id(key_text) -> Column:
    """First ':' field of a left key (the vehicle id)."""
    return F.substring_index(_col(key_text), ":", 1)


def compose_left_key(id_col, fk_col) -> Column:
    """`<id>:<fk>`; NULL if either part is NULL (never a shortened key)."""
    return F.concat(_col(id_col), F.lit(":"), _col(fk_col))


def result_text(key, left_value, fk, right_value) -> Column:
    """'lhs: (<key>,<left>), rhs: (<fk>,<right>)' with decimal integers."""
    parts = [F.lit("lhs: ("), _col(key), F.lit(","), _col(left_value), F.lit("), rhs: ("), _col(fk), F.lit(","), _col(right_value), F.lit(")")]
    return F.concat(*[part.cast("string") for part in parts])


def decode_error(key, value, topic, left_topic: str) -> Column:
    """First reason the record cannot be decoded, or NULL for a good record.

    The foreign-key test applies to records of the left topic only.
    """
    k, v = _col(key), _col(value)
    text = utf8_text(k)
    return (
        F.when(k.isNull(), F.lit(NULL_KEY))
        .when(text.isNull(), F.lit(BAD_UTF8))
        .when(v.isNull(), F.lit(NULL_VALUE))
        .when(F.length(v) != 4, F.lit(BAD_LENGTH))
        .when((_col(topic) == left_topic) & ~has_foreign_key(text), F.lit(NO_FK))
    )
