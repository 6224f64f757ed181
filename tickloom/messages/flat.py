"""Fast-path parsing for payloads that ``from_json`` can read losslessly.

A payload qualifies if it is a flat object with no duplicate keys and every known field has its declared type.
Nearly all messages qualify, and ``from_json`` is several times cheaper than variant parsing. False negatives
in the regex are safe, since rejected payloads fall back to the strict parser.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from tickloom.functions.sql import literal

# The duplicate check scans the rest of the payload for each unknown key, so it only pays off for short payloads.
LONGEST_FLAT_BYTES = 1024

WHITESPACE_PATTERN = r"[ \t\r\n]*"

# Printable ASCII that needs no escaping. Java uses a lookup table for listed characters, but tests ranges one by one.
STRING_CHARS_PATTERN = (
    "["
    + re.escape("".join(chr(code) for code in range(32, 127) if chr(code) not in '"\\'))
    + "]*"
)
STRING_PATTERN = f'"{STRING_CHARS_PATTERN}"'

# Numbers that both parsers convert to the same double: no negative zero, and nothing that could overflow.
NUMBER_PATTERN = r"(?:0|-?[1-9]\d{0,14})(?:\.\d{1,18})?(?:[eE][+-]?\d)?"

VALUE_PATTERNS = {
    "text": STRING_PATTERN,
    "number": NUMBER_PATTERN,
    "numeral": rf"{STRING_PATTERN}|[1-9]\d{{0,14}}",
}


@dataclass(frozen=True)
class FlatJsonParser:
    """Parser for flat JSON objects with the field types in ``kinds``. A null ``nullable`` field counts as missing."""

    kinds: Mapping[str, str]
    nullable: Collection[str]
    allow_extra: bool

    def read(self, field_names: Iterable[str]) -> str:
        """Return SQL that parses the given fields into a struct, or yields null if ``payload`` does not qualify."""
        schema_ddl = ", ".join(
            f"`{name}` {'DOUBLE' if self.kinds[name] == 'number' else 'STRING'}"
            for name in field_names
        )
        is_flat = f"octet_length(payload) <= {LONGEST_FLAT_BYTES} AND payload RLIKE {literal(self._pattern())}"
        return f"if({is_flat}, from_json(payload, {literal(schema_ddl)}), NULL)"

    def _pattern(self) -> str:
        member_patterns = []
        for index, (name, kind) in enumerate(self.kinds.items()):
            if kind in VALUE_PATTERNS:
                # Reject duplicate keys: this empty group can only match if it has not matched before.
                duplicate_guard = rf"(?<seen{index}>(?!\k<seen{index}>))"
                value_pattern = VALUE_PATTERNS[kind] + (
                    "|null" if name in self.nullable else ""
                )
                member_patterns.append(
                    f'{re.escape(name)}":{duplicate_guard}{WHITESPACE_PATTERN}(?:{value_pattern})'
                )
        if self.allow_extra:
            unknown_key = f'(?!(?:{"|".join(map(re.escape, self.kinds))})")(?<name>{STRING_CHARS_PATTERN})'
            member_patterns.append(
                rf'{unknown_key}":(?!.*"\k<name>"){WHITESPACE_PATTERN}(?:{STRING_PATTERN}|{NUMBER_PATTERN}|true|false|null)'
            )
        return rf'(?s)\A\{{{WHITESPACE_PATTERN}(?:"(?:{"|".join(member_patterns)})(?:,{WHITESPACE_PATTERN}(?=")|{WHITESPACE_PATTERN}(?=\}})))++\}}{WHITESPACE_PATTERN}\z'
