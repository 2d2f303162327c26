"""Test the batch quote parser against a line-by-line reference parser. All messages are synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from forecourt.llm.quote_levels import QuotedLines

MESSAGE_FRAGMENTS = [
    "\n",
    "\r\n",
    "\n> ",
    "\n>>",
    ">",
    " ",
    "\t",
    ".",
    "? ",
    "a",
    "É",
    "文",
    "B wrote:",
]
MESSAGES = st.none() | st.lists(st.sampled_from(MESSAGE_FRAGMENTS), max_size=25).map(
    "".join
)


def parse_quoted_lines(message: str | None) -> list[tuple[int, str]]:
    text = re.sub(
        r"(?m)^.*wrote:[ \t]*\n(?=\s*>)", "", (message or "").replace("\r\n", "\n")
    )
    levels = [
        (re.match(r"[> \t]*", line)[0].count(">"), line) for line in text.split("\n")
    ]
    return [(level, line.lstrip("> \t") if level else line) for level, line in levels]


def extract_sentences(lines: list[tuple[int, str]], level: int) -> list[str]:
    text = " ".join(
        line if line_level == level and line.strip() else "\n"
        for line_level, line in lines
    ).lower()
    return [
        "".join(part.split())
        for part in re.split(r"(?<=[.?])\s|\n", text)
        if part.strip()
    ]


def summarize_passage(level: int, passage: str) -> tuple[int, int, int]:
    return level, xxh3_64_intdigest(passage.encode()), len(passage)


def to_unsigned_hash_tuples(passages: pa.ListScalar) -> list[tuple[int, int, int]]:
    return [
        (passage["level"], passage["hash"] % 2**64, passage["chars"])
        for passage in passages.as_py()
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(MESSAGES, min_size=1, max_size=4))
def test_unquoted_text_and_passages_match_reference(messages):
    parsed = QuotedLines.of(pa.array(["not in the slice", *messages], pa.string())[1:])
    for message, unquoted, passages, sentences in zip(
        messages, parsed.own_texts(), *parsed.passages(), strict=True
    ):
        lines = parse_quoted_lines(message)
        levels = [
            (level, extract_sentences(lines, level)) for level in sorted(dict(lines))
        ]
        assert (
            unquoted.as_py()
            == "\n".join(line for level, line in lines if not level).strip()
        )
        assert to_unsigned_hash_tuples(passages) == [
            summarize_passage(level, "".join(parts)) for level, parts in levels if parts
        ]
        assert sorted(to_unsigned_hash_tuples(sentences)) == sorted(
            {
                summarize_passage(level, part)
                for level, parts in levels
                if len(parts) > 1
                for part in parts
            }
        )
