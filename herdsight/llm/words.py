"""Words of raw UTF-8 text, by byte tables: fast, and independent of Unicode versions."""

from __future__ import annotations

UPPER, LOWER, DIGITS = (bytes(range(ord(a), ord(b) + 1)) for a, b in ("AZ", "az", "09"))


def folding(kept: bytes) -> bytes:
    """A table that lower-cases A to Z, keeps a to z, the given bytes and all beyond ASCII, and turns the rest into spaces."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for byte in LOWER + kept:
        table[byte] = byte
    for upper, lower in zip(UPPER, LOWER):
        table[upper] = lower
    return bytes(table)


LETTERS, LETTERS_AND_DIGITS = folding(b""), folding(DIGITS)


def words(text: bytes | None, table: bytes) -> list[bytes]:
    """The runs of bytes that table keeps; a null text has none."""
    return (text or b"").translate(table).split()
