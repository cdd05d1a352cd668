"""Detect email addresses, IPv4 addresses, card numbers and international phone numbers by regex and checksum.

Each kind is matched left to right, and matches of the same kind never overlap. A match that fails
validation is dropped, and its substrings are not retried. All four detectors run in linear time.
"""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_BYTES = (string.ascii_letters + string.digits + "._%+-").encode()
_NOT_DIGITS = bytes(byte for byte in range(256) if chr(byte) not in string.digits)
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
# Maps each digit to the digit sum of its double, for the Luhn checksum.
_LUHN_DOUBLED = bytes.maketrans(b"0123456789", b"0246813579")


def find(text: bytes) -> list[tuple[int, int, int]]:
    """Return all matches as sorted (start byte, index into `KINDS`, end byte) tuples."""
    spans_by_kind = [_find_emails(text) if b"@" in text else ()]
    if _extract_digits(text):
        detectors = (_IP, _is_ip_address), (_CARD, _is_card), (_PHONE, _is_phone)
        spans_by_kind += [
            [m.span() for m in pattern.finditer(text) if is_valid(m[0])]
            for pattern, is_valid in detectors
        ]
    return sorted(
        (start, kind, end)
        for kind, spans in enumerate(spans_by_kind)
        for start, end in spans
    )


def _find_emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning backwards from each domain.

    A forward scan would try every suffix of every long word.
    """
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_BYTES))
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end()


def _extract_digits(text: bytes) -> bytes:
    return text.translate(None, _NOT_DIGITS)


def _is_ip_address(found: bytes) -> bool:
    return all(int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in found.split(b"."))


def _is_card(found: bytes) -> bool:
    digits = _extract_digits(found)
    luhn_digits = digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED)
    return (
        14 <= len(digits) <= 19
        and sum(byte - ord("0") for byte in luhn_digits) % 10 == 0
    )


def _is_phone(found: bytes) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15
