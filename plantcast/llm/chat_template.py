"""Chat template helpers to format and parse conversations with a loss mask, using only built-in Spark functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantcast.llm.corpus import let, null_to_empty

# Strings that widely used tokenizers and chat formats treat as control tokens.
RESERVED = ("<s>", "</s>", "<unk>", "<|endoftext|>", "[INST]", "[/INST]")


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that serializes each turn as `start`, role, `separator`, text, `end`.

    Control tokens (the delimiters and `reserved` strings) inside a role or text are escaped with a backslash after
    their first character. Tokens that already have backslashes there get one more, so escaping is reversible and
    all other text is left unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = RESERVED
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls}
        if "\\" in first_chars or any(
            len(t) < 2 or {"\\", *first_chars} & set(t[1:]) for t in self._controls
        ):
            raise ValueError(
                "a control string needs a first character that stands nowhere else in any, and no backslash"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text. Null becomes an empty string."""
        patterns = (
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self._controls
        )
        return F.regexp_replace(
            null_to_empty(text),
            f"(?=[{self._openers}])(?:{'|'.join(patterns)})",
            r"$0\\",
        )

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by `escape`."""
        patterns = (
            rf"{re.escape(token[0])}\\++{re.escape(token[1:])}"
            for token in self._controls
        )
        return F.regexp_replace(
            text,
            rf"(?=[{self._openers}])(?={'|'.join(patterns)})([{self._openers}])\\",
            "$1",
        )

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return F.concat(F.lit(self.start), self.escape(role), F.lit(self.separator))

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into (`role`, `text`) structs using only its delimiters."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(turn, self.separator, 1), self.start, -1
            )
            text = F.substring_index(turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text for each byte span of a loss mask."""

        def extract(data: Column, span: Column) -> Column:
            return self.unescape(
                F.substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
                    "string"
                )
            )

        return let(
            formatted.cast("binary"),
            lambda data: F.transform(loss_spans, lambda span: extract(data, span)),
        )

    @property
    def _openers(self) -> str:
        return re.escape("".join(sorted({token[0] for token in self._controls})))
