"""Tokenize text into terms: runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased."""

from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Table for ``bytes.translate`` that lowercases term bytes and maps every other byte to a space.
NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def split_terms(text: bytes) -> list[bytes]:
    """Split UTF-8 text into terms, preserving order and duplicates."""
    return text.translate(NORMALIZATION_TABLE).split()
