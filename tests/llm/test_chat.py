"""Tests for chat layout parsing and lossless chat template round trips. All chat turns are synthetic."""

import json
import random
from hashlib import sha256

from pyspark.sql.functions import col, lit, size, struct, to_json

from larder.llm.chat import (
    audit_digests,
    format_chats,
    group_turns,
    masked_text,
    parse_turns,
)
from larder.llm.chat_layouts import PromptReplyLayout, field_paths
from tests.comparison import to_sorted_rows
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, with_conflicting_columns

RECORDS = "place int, record string"
ROWS = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def formatted(frame, records, **kwargs):
    texts = (
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    )
    return format_chats(frame(RECORDS, enumerate(texts)), **kwargs).orderBy("place")


def test_field_paths_include_nested_objects_and_arrays():
    record = '{"a": {"b": [{"c": 1}, {"d": null}]}, "e": []}'
    assert field_paths(record) == {"a", "a.b", "a.b[]", "a.b[].c", "a.b[].d", "e"}


def test_normalizes_all_layouts_to_canonical_turns(frame):
    parts = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "!"}]
    with_context = [("user", "Q\n\nC"), ("assistant", "A")]
    cases = [
        ({"prompt": "Q", "completion": "A"}, "prompt_completion", EXCHANGE),
        (
            {"completion": None, "prompt": 7},
            "prompt_completion",
            [("user", "7"), ("assistant", "")],
        ),
        (
            {"prompt": "Q", "response": "A", "system": "S"},
            "prompt_response",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"question": "Q", "answer": "A", "meta": {"id": 1}},
            "question_answer",
            EXCHANGE,
        ),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction_output",
            EXCHANGE,
        ),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "instruction_response",
            with_context,
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        (
            {"turns": [{"role": "tool"}, {"text": "T"}]},
            "turns",
            [("tool", ""), ("", "T")],
        ),
        (
            {
                "prompt": "x",
                "response": "y",
                "messages": [{"role": "user", "content": "Q"}],
            },
            "messages",
            EXCHANGE[:1],
        ),
        (
            {"messages": [{"role": "a", "content": parts}, {"content": "B"}]},
            "message_parts",
            [("a", "Q!"), ("", "B")],
        ),
        *(
            (invalid, None, None)
            for invalid in (
                {"prompt": "Q"},
                {"messages": []},
                "[1]",
                "{broken",
                "",
                None,
            )
        ),
    ]
    actual = formatted(frame, [record for record, *_ in cases]).collect()
    assert [(row.layout, row.turns) for row in actual] == [case[1:] for case in cases]
    assert (
        actual[0].fingerprint == actual[1].fingerprint
        and len({row.fingerprint for row in actual[1:12]}) == 11
    )
    assert (
        actual[0].formatted
        == "<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\nA<|im_end|>\n"
    )
    assert actual[0].loss_spans == [(51, 52)]
    assert actual[-1].formatted is None and actual[-1].loss_spans is None


def test_custom_layout_supports_nested_fields(frame):
    layouts = {"ticket": PromptReplyLayout("ticket.body", "reply.text")}
    record = {"ticket": {"body": "Q"}, "reply": {"text": "A"}}
    assert formatted(frame, [record], layouts=layouts).first().turns == EXCHANGE


def test_round_trip_preserves_adversarial_texts_and_roles(frame):
    rng = random.Random(1)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant", *"<|\\\n\r $1+%é😀\0"]

    def adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    chats = [
        [
            (rng.choice(["user", "assistant", adversarial_text()]), adversarial_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    chats.append([("assistant", "<\\|😀\n" * 200_000)] * 2)
    records = [
        {"turns": [{"role": role, "text": text} for role, text in chat]}
        for chat in chats
    ]
    text_col = col("formatted")
    result_df = formatted(frame, records).select(
        text_col, parse_turns(text_col), masked_text(text_col, col("loss_spans"))
    )
    for chat, (formatted_text, turns, masked) in zip(
        chats, result_df.collect(), strict=True
    ):
        assert turns == chat and formatted_text.count("<|") == 2 * len(chat)
        assert masked == "".join(text for role, text in chat if role == "assistant")


def test_preserves_extra_columns_and_overwrites_output_columns(frame):
    records_df = with_conflicting_columns(
        frame(RECORDS, [(None, '{"prompt": "Q", "completion": "A"}')] * 2)
    )
    actual = format_chats(records_df.withColumn("turns", lit(0))).collect()
    assert [
        (row[2 : 2 + len(CONFLICTING_COLUMN_NAMES)], row.turns) for row in actual
    ] == [(CONFLICTING_COLUMN_NAMES, EXCHANGE)] * 2


def test_digests_match_ordered_turns_for_split_and_unsplit_conversations(frame):
    chats = {
        None: [(0, "user", "no id")],
        1: [
            (turn, ["user", "assistant"][turn % 2], f"é{turn}")
            for turn in range(-3, 20)
        ],
        2: [
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", ""),
            (None, "assistant", "z"),
        ],
        3: [
            (-1, "user", "a"),
            (0, "user", "b"),
            *[(1, "assistant", "copy")] * 50,
            (1, "user", "c"),
            (9, "user", "d"),
        ],
    }
    rows = [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns]

    def compute_digests(rows):
        parts_df = group_turns(with_conflicting_columns(frame(ROWS, rows)), max_turns=5)
        assert parts_df.where("size(turns) > 5").isEmpty()
        return to_sorted_rows(
            audit_digests(
                format_chats(parts_df.withColumn("record", to_json(struct("turns"))))
            )
        )

    for actual, (conv_id, turns) in zip(
        compute_digests(rows[::-1]), chats.items(), strict=True
    ):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        assert actual == (
            conv_id,
            len(turns),
            turns_digest,
            len(loss_text),
            loss_digest,
            len(transcript) + 22 * len(turns),
        )
    assert compute_digests([]) == []


def test_loss_mask_handles_record_with_many_turns(frame):
    # Synthetic turns: some are empty, and the rest start with a byte order mark and contain a non-BMP character.
    texts = [f"\ufeff{n} 😀 <|" * (n % 3) for n in range(2**15 + 1)]
    messages = [
        {"role": "user" if n % 2 else "assistant", "content": text}
        for n, text in enumerate(texts)
    ]
    formatted_df = format_chats(
        frame("record string", [(json.dumps({"messages": messages}),)])
    )
    actual = formatted_df.select(
        size("loss_spans"), masked_text(col("formatted"), col("loss_spans"))
    ).first()
    assert tuple(actual) == (2**14 + 1, "".join(texts[::2]))
