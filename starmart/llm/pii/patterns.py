"""Linear-time regex detection of fixed-format PII. Matches of the same kind are leftmost and non-overlapping."""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART_CHARS = (string.ascii_letters + string.digits + "._%+-").encode()
DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every position in a long run of digits.
IP_PATTERN = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
NON_DIGIT_PATTERN = re.compile(rb"[^0-9]")


def find_pattern_matches(text: bytes) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each match that passes validation. Substrings of invalid matches are not retried."""
    matches = [("email", start, end) for start, end in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, _is_valid_ip),
        ("card", CARD_PATTERN, _is_valid_card),
        ("phone", PHONE_PATTERN, _is_valid_phone),
    ):
        matches += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return matches


def _find_emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield email spans by extending each domain match left over its local part, stopping at the previous match."""
    min_start = 0
    for domain in DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()


def _is_valid_ip(match: bytes) -> bool:
    octets = (octet.lstrip(b"0") or b"0" for octet in match.split(b"."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card(match: bytes) -> bool:
    digits = [byte - ord("0") for byte in reversed(NON_DIGIT_PATTERN.sub(b"", match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone(match: bytes) -> bool:
    return 10 <= len(NON_DIGIT_PATTERN.sub(b"", match)) <= 15
