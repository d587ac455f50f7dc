"""Chat template that delimits turns and escapes text to prevent control token injection."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control strings from common chat formats, which a tokenizer may interpret as special tokens.
COMMON_CONTROL_TOKENS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``<|role|>``, a newline, the text, ``</s>`` and another newline.

    Text is escaped by doubling backslashes and inserting a backslash after the first character of
    any of the three delimiters or the ``reserved`` strings. Escaped text contains no control
    strings, and replacing each backslash-character pair with its second character restores the
    original. Roles are URL-encoded.
    """

    before_role: str = "<|"
    after_role: str = "|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = COMMON_CONTROL_TOKENS

    def __post_init__(self) -> None:
        if not all(re.fullmatch(r"[^\\\n]{2,}", control) for control in self.controls):
            raise ValueError(
                "a control string needs two characters, and no backslash or new line"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, none of which can appear in escaped text."""
        return (self.before_role, self.after_role, self.end, *self.reserved)

    @property
    def closing(self) -> str:
        """The suffix appended to the text of every turn."""
        return f"{self.end}\n"

    def opening(self, role: Column) -> Column:
        """Build the role header that precedes the text of a turn."""
        return F.concat(
            F.lit(self.before_role), F.url_encode(role), F.lit(f"{self.after_role}\n")
        )

    def escape(self, text: Column) -> Column:
        """Escape all backslashes and control strings in the text."""
        # Starting with a character class lets the regex engine skip ordinary text quickly.
        tokens = ("\\", *self.controls)
        first_chars = "".join(rf"\x{{{ord(token[0]):x}}}" for token in tokens)
        lookarounds = (
            rf"(?<=\x{{{ord(token[0]):x}}})(?={_quote_regex(token[1:])})"
            for token in tokens
        )
        return F.regexp_replace(
            text, f"[{first_chars}](?:{'|'.join(lookarounds)})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted chat into an array of turns with ``role`` and unescaped ``text``."""

        def parse_turn(raw_turn: Column) -> Column:
            header = F.substring_index(raw_turn, "\n", 1)
            role_length = F.length(header) - len(self.before_role + self.after_role)
            role = F.url_decode(
                F.substr(header, F.lit(len(self.before_role) + 1), role_length)
            )
            text = self.unescape(F.substr(raw_turn, F.length(header) + 2))
            return F.struct(role.alias("role"), text.alias("text"))

        raw_turns = F.array_remove(F.split(formatted, _quote_regex(self.closing)), "")
        return F.transform(raw_turns, parse_turn)


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
