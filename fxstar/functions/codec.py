"""windows-1251 decoding as a native column expression.

Spark's ``decode`` accepts only a few standard charsets. Every byte is first
widened to the code point of the same number (ISO-8859-1), which is lossless,
and the 128 upper code points are then translated to their windows-1251
characters. Byte 0x98 has no character in that code page; ``translate``
deletes characters listed in its source set beyond the end of the target
set, so such bytes are dropped, as a decoder that ignores errors would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cp1251_tables() -> tuple[str, str]:
    """Source and target sets for ``translate``, built from Python's codec."""
    mapped_src, mapped_dst, unmapped = [], [], []
    for byte in range(0x80, 0x100):
        try:
            ch = bytes([byte]).decode("cp1251")
        except UnicodeDecodeError:
            unmapped.append(chr(byte))
            continue
        mapped_src.append(chr(byte))
        mapped_dst.append(ch)
    return "".join(mapped_src) + "".join(unmapped), "".join(mapped_dst)


CP1251_SRC, CP1251_DST = _cp1251_tables()


def latin1_text(content: Column) -> Column:
    """Bytes widened one-to-one to code points 0-255."""
    return F.decode(content, "ISO-8859-1")


def decode_cp1251(content: Column) -> Column:
    """Decode windows-1251 bytes to text, dropping bytes without a character."""
    return F.translate(latin1_text(content), CP1251_SRC, CP1251_DST)


def undecodable_bytes(content: Column) -> Column:
    """Number of bytes that windows-1251 cannot decode."""
    return (F.char_length(latin1_text(content))
            - F.char_length(decode_cp1251(content))).cast("int")
