"""Test conversation thread reconstruction from quoted text. All messages are synthetic."""

from __future__ import annotations

import random

from forecourt.llm.quotations import build_conversations
from tests.llm.support import generate_text, create_df, with_conflicting_columns
from tests.support import collect_rows

QUESTION = (
    "Which of the two ferries leaves the island first? I have to be home by noon."
)
ANSWER = "The small one does, unless the tide is very low."


def create_messages_df(spark, rows):
    return with_conflicting_columns(
        create_df(
            spark, rows, "message_id long, sent_at long, role string, text string"
        )
    )


def quoted(text: str) -> str:
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_nested_partial_and_rewrapped_quotes(spark):
    texts = {
        10: QUESTION,
        11: f"Today A wrote:\r\n> WHICH of the two ferries\r\n> leaves the island first?\r\n\r\n{ANSWER}",
        12: f"Thanks.\n\nB wrote:\n> A wrote:\n>> {QUESTION}\n>\n> {ANSWER}",
        13: f"> A lost message said something else entirely here.\n> > {QUESTION}\nTake the bridge.",
        14: "> Thanks.\nYou are welcome.",
        15: "> Thanks. This came from somewhere outside the archive.\nNew topic: 3 > 2.",
    }
    rows = [(n, n, "user", text) for n, text in texts.items()]
    actual = collect_rows(
        build_conversations(create_messages_df(spark, rows)),
        "conv_id",
        "turn",
        "message_id",
        "parent_id",
        "text",
    )
    assert sorted(actual) == [
        (10, 0, 10, None, QUESTION),
        (10, 1, 11, 10, ANSWER),
        (10, 2, 13, 10, "Take the bridge."),
        (10, 3, 12, 11, "Thanks."),
        (10, 4, 14, 12, "You are welcome."),
        (15, 0, 15, None, "New topic: 3 > 2."),
    ]


def test_handles_edge_case_messages(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, None, None, long_text),
        (2, 5, "user", quoted(long_text)),
        (2, 5, "user", quoted(long_text)),
        (2, 6, "user", "a later row with the same id"),
        (3, 7, "user", None),
        (4, 7, "user", ""),
        (None, 7, "user", QUESTION),
        # Two messages with the same timestamp that quote each other.
        (5, 8, "user", f"{quoted(ANSWER)}\n{QUESTION}"),
        (6, 8, "user", f"{quoted(QUESTION)}\n{ANSWER}"),
        # A duplicate of earlier text, followed by a reply that quotes it.
        (7, 9, "user", QUESTION),
        (8, 10, "user", quoted(QUESTION)),
    ]
    actual = collect_rows(
        build_conversations(create_messages_df(spark, rows)),
        "message_id",
        "parent_id",
        "text",
    )
    expected_parents = [None, 1, None, None, None, 5, None, 7]
    expected_texts = [long_text, "", "", "", QUESTION, ANSWER, QUESTION, ""]
    assert sorted(actual) == list(zip(range(1, 9), expected_parents, expected_texts))
    assert build_conversations(create_messages_df(spark, [])).isEmpty()


def test_reconstructs_threads_with_deep_chain_and_high_fan_out(big_spark):
    rng = random.Random(9)
    parents = [
        None,
        *range(20),
        *[0] * 300,
        None,
        *(rng.randrange(321, n) for n in range(322, 400)),
    ]
    ids = rng.sample(range(10**6), len(parents))
    bodies = [f"{generate_text(n, 9)}. {generate_text(-n - 1, 5)}" for n in range(400)]
    texts, nodes = [], []
    for n, parent in enumerate(parents):
        texts.append(
            bodies[n] if parent is None else f"{quoted(texts[parent])}\n\n{bodies[n]}"
        )
        nodes.append(
            (ids[n], 0, n)
            if parent is None
            else (nodes[parent][0], nodes[parent][1] + 1, n)
        )
    expected = []
    for root_id in (ids[0], ids[321]):
        for turn, (_, depth, n) in enumerate(
            sorted(node for node in nodes if node[0] == root_id)
        ):
            expected.append(
                (
                    root_id,
                    turn,
                    "user",
                    bodies[n],
                    ids[n],
                    ids[parents[n]] if depth else None,
                    depth,
                )
            )
    rows = [(ids[n], n, "user", text) for n, text in enumerate(texts)]
    assert sorted(
        collect_rows(build_conversations(create_messages_df(big_spark, rows)))
    ) == sorted(expected)


def test_resolves_trimmed_quotes_despite_shared_signature(big_spark):
    signature = "Sent from the ferry."
    parents = [None, *(random.Random(n).randrange(n) for n in range(1, 300))]
    first_sentences = [f"{generate_text(n, 12)}." for n in range(300)]
    bodies = [
        f"{sentence} {generate_text(-n - 1, 8)}. {signature}"
        for n, sentence in enumerate(first_sentences)
    ]
    rows = [(0, 0, "user", bodies[0])]
    for n, parent in enumerate(parents[1:], 1):
        quote = (
            bodies[parent]
            if n % 3 == 0
            else f"{first_sentences[parent]}\n\n{signature}"
        )
        rows.append((n, n, "user", f"{quoted(quote)}\n{bodies[n]}"))
    conversations_df = build_conversations(
        create_messages_df(big_spark, rows + [rows[7]] * 150)
    )
    assert sorted(
        collect_rows(conversations_df, "message_id", "parent_id", "text")
    ) == list(zip(range(300), parents, bodies))


def test_nested_quote_disambiguates_parents_with_identical_text(spark):
    body = f"{ANSWER} Ask at the pier."
    first, second = (
        f"{quoted(question)}\n{body}"
        for question in (QUESTION, "Which ferry takes bicycles?")
    )
    trimmed = f"{quoted(QUESTION.partition(' I have')[0])}\n{ANSWER}"
    replies = [
        first,
        second,
        trimmed,
        body,
        f"> Something that nobody here has ever said.\n{body}",
    ]
    texts = [
        QUESTION,
        "Which ferry takes bicycles?",
        first,
        second,
        *map(quoted, replies),
    ]
    conversations_df = build_conversations(
        create_messages_df(
            spark, [(n, n, "user", text) for n, text in enumerate(texts)]
        )
    )
    assert dict(collect_rows(conversations_df, "message_id", "parent_id")) == dict(
        enumerate([None, None, 0, 1, 2, 3, 2, 3, 3])
    )
