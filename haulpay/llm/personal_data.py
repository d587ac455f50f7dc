"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from haulpay.llm.words import byte_in, to_utf8_bytes


class Span(NamedTuple):
    """A text span in code point offsets (end exclusive), with its replacement string."""

    kind: str
    start: int
    end: int
    replacement: str


class _EntityRule(NamedTuple):
    needs_one_of: bytes
    pattern: re.Pattern
    is_valid: Callable[[str], bool]
    canonical: Callable[[str], str]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


# A match is valid only if its capture group matched. Consuming the leading run even when the group
# fails gives the same matches as retrying inside the run, in linear rather than quadratic time.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"
)
_IP_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9]((?:[ -]?[0-9])++)")
_PHONE_PATTERN = re.compile(r"\+([0-9][ ().0-9-]+[0-9])")
_ENTITY_RULES = {
    "email": _EntityRule(b"@", _EMAIL_PATTERN, bool, str.lower),
    "ip": _EntityRule(b"0123456789", _IP_PATTERN, _is_ip_address, str),
    "card": _EntityRule(b"0123456789", _CARD_PATTERN, _is_card_number, _extract_digits),
    "phone": _EntityRule(b"+", _PHONE_PATTERN, _is_phone_number, _extract_digits),
}
ENTITY_KINDS = tuple(_ENTITY_RULES)


def find_entities(texts: pa.StringArray) -> dict[int, list[Span]]:
    """Return PII spans by row index, sorted by start offset and then by ``ENTITY_KINDS`` order.

    Rows without matches are omitted. Matches of the same kind are leftmost and non-overlapping,
    but matches of different kinds may overlap. A match that fails validation is dropped without
    searching for a shorter match inside it.
    """
    data, offsets = to_utf8_bytes(texts)
    spans_by_row = defaultdict(list)
    for kind, rule in _ENTITY_RULES.items():
        trigger_positions = np.flatnonzero(byte_in(data, rule.needs_one_of))
        for row in np.flatnonzero(
            np.diff(np.searchsorted(trigger_positions, offsets))
        ).tolist():
            for match in rule.pattern.finditer(texts[row].as_py()):
                if match.lastindex and rule.is_valid(match[0]):
                    spans_by_row[row].append(
                        Span(kind, *match.span(), f"[{kind.upper()}]")
                    )
    return {
        row: sorted(spans, key=lambda span: span.start)
        for row, spans in spans_by_row.items()
    }


def canonicalise_entity(text: str, span: Span) -> str:
    """Return a canonical ``kind:value`` key shared by formatting variants of the same entity."""
    return (
        f"{span.kind}:{_ENTITY_RULES[span.kind].canonical(text[span.start : span.end])}"
    )
