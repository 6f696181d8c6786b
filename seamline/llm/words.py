"""Words of UTF-8 texts, split without decoding."""

from __future__ import annotations

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

#: Lower-cases A-Z only.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(ALPHANUMERIC).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs between ASCII white space."""
    return text.translate(LOWER).split() if text else []
