"""Tests for chat formatting. All chat turns are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from filmloom.llm import chats
from filmloom.llm.chat_template import escape, parse, render, unescape
from filmloom.llm.chats import digest_chats, format_chats
from tests.llm.by_hand import sha256
from tests.llm.samples import make_dataframe, generate_text
from tests.support import rows_of

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, message_id string, seq bigint, kind string, role string,"
    " text string"
)
MARKERS = ["<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[/ROLE]"]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*MARKERS, *"<[\\/s>]\n 🎬", "INST]"])
).map("".join)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_template_round_trips_arbitrary_turns(turns):
    text, spans = render(turns)
    assert list(parse(text)) == turns
    span_texts = [unescape(text[start:end]) for start, end in spans]
    assert span_texts == [content for role, content in turns if role == "assistant"]
    assert not [
        marker
        for marker in MARKERS
        for _, content in turns
        if marker in escape(content)
    ]


def test_reconstructs_final_messages_from_events(spark):
    events = [
        (1, 0, "a", 1, "delta", "user", "Helo"),
        (1, 0, "a", 5, "edit", None, "Hello [IN"),
        (1, 0, "a", 6, "delta", None, " arrives after the edit"),
        (1, 1, "b", 2, "delta", "assistant", "First try"),
        (1, 1, "b", 7, "regenerate", None, None),
        (1, 1, "b", 8, "delta", None, "Hi </"),
        (1, 1, "b", 8, "delta", None, "Hi </"),
        (1, 1, "b", 10, "delta", None, "s>"),
        (1, 1, "b", 11, "typing", "user", "no known kind"),
        (1, 2, "c", 12, "delta", "user", "withdrawn"),
        (1, 2, "c", 13, "delete", None, None),
        (1, 3, "d", 14, "delete", "tool", None),
        (1, 3, "d", 15, "edit", None, "42"),
        (2, 0, "a", 1, None, "user", "nothing is left of this one"),
        (None, 4, "b", 1, "delta", "assistant", None),
        (None, 4, "a", 1, "delta", None, "y"),
        (None, 4, "a", 1, "delta", None, "x"),
        (None, 4, "a", None, "delta", None, "w"),
        (3, None, None, None, "edit", "system", "no turn"),
    ]
    random.Random(6).shuffle(events)
    actual = {
        row[0]: row[3:]
        for row in rows_of(format_chats(make_dataframe(spark, events, EVENT_SCHEMA)))
    }
    rendered = r"<s>[INST]Hello [IN[/INST]Hi <\/s></s>[ROLE]tool[/ROLE]42</s>"
    assert actual == {
        1: (3, rendered, [{"start": 25, "end": 33}]),
        None: (2, "<s>[ROLE][/ROLE]wxy</s></s>", [{"start": 23, "end": 23}]),
        3: (1, "<s>[SYS]no turn[/SYS]", []),
    }


def test_splits_large_conversation_without_data_loss(spark, as_if_huge):
    turns = [
        (["user", "assistant"][n % 2], generate_text(20_000 if n == 7 else 9, n))
        for n in range(3000)
    ]
    events = [
        (1, n, "m", seq, "delta", role, chunk)
        for n, (role, text) in enumerate(turns)
        for seq, chunk in enumerate([text[:11], text[11:]])
    ]
    rows = sorted(
        rows_of(
            format_chats(
                make_dataframe(spark, events, EVENT_SCHEMA), 500, piece_chars=10_000
            )
        )
    )
    assert {row[1] for row in rows} == set(range(6)) and len(rows) > 12
    assert [turn for row in rows for turn in parse(row[4])] == turns
    assert "".join(row[4] for row in rows) == render(turns)[0]


def test_text_and_digest_are_independent_of_turn_numbering_and_part_size(spark):
    turns = [
        ("user", "2+2?"),
        ("assistant", "4 </s>"),
        ("user", "3+3?"),
        ("assistant", "6"),
    ]
    turn_numbers_by_conv = {
        1: [0, 1, 2, 3],
        2: [1_000, 2_000, 3_000, 2**40],
        None: [None, -5, 0, 9_000],
    }
    events = [
        (conv_id, turn, "m", 0, "edit", *message)
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for turn, message in zip(turn_numbers, turns)
    ]
    events_df = make_dataframe(
        spark, [*events, (2, 7, "m", 0, "delete", "user", None)], EVENT_SCHEMA
    )
    text, _ = render(turns)
    assert rows_of(format_chats(events_df).select("text")) == [(text,)] * 3

    turns_digest = sha256(*(f"{role}\n{content}\n" for role, content in turns))
    expected = {
        (conv_id, 4, turns_digest, 7, sha256("4 </s>6"), len(text))
        for conv_id in turn_numbers_by_conv
    }
    for turns_per_part in (1, 4, 100):
        actual = rows_of(digest_chats(events_df, turns_per_part))
        assert set(actual) == expected and len(actual) == 3


def test_pruning_superseded_events_preserves_output(spark, monkeypatch):
    rng = random.Random(8)
    column_values = (
        [None, *range(40)],
        [None, 0, 1],
        [None, "a", "b"],
        [None, *range(6)],
        [None, "delta", "delta", "delta", "edit", "regenerate", "delete"],
        [None, None, "user", "assistant"],
        [None, *"xyz"],
    )
    events_df = make_dataframe(
        spark,
        [tuple(map(rng.choice, column_values)) for _ in range(3_000)],
        EVENT_SCHEMA,
    )
    with_pruning = rows_of(format_chats(events_df).orderBy("conv_id", "part"))
    monkeypatch.setattr(chats, "_drop_replaced", lambda batches: batches)
    assert with_pruning == rows_of(format_chats(events_df).orderBy("conv_id", "part"))


def test_handles_empty_input(spark):
    assert format_chats(make_dataframe(spark, [], EVENT_SCHEMA)).count() == 0
    assert digest_chats(make_dataframe(spark, [], EVENT_SCHEMA)).count() == 0
