"""Test prefix-target expansion and its round trip. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpora import EDGE_CASE_TEXTS, TURNS, index_by_id, generate_text
from tickloom.llm.chat import ChatTemplate, expand_replies
from tickloom.llm.reports import chat_round_trip


def create_turns_df(spark, rows: list[tuple]):
    records = [dict(zip(TURNS.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, TURNS))


def assert_round_trip(spark, rows: list[tuple], **options) -> None:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    colliding_df = create_turns_df(spark, rows).withColumns(
        {"turns": lit(1), "n_turns": lit("x")}
    )
    result = index_by_id(chat_round_trip(colliding_df, **options))
    assert result.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        replies = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        assert {
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
            "loss_chars": len(replies),
            "loss_sha256": hashlib.sha256(replies.encode()).hexdigest(),
        }.items() <= result[conv_id].items()


def test_creates_one_training_example_per_reply(spark):
    messages = zip(["user", "assistant"] * 3, ["Hi", "Hé😀", "</s>", "No", "?"])
    turns_df = create_turns_df(
        spark, [(1, i, *message) for i, message in enumerate(messages)][::-1]
    )
    first, second = expand_replies(turns_df).orderBy("n_turns").collect()
    assert first.text == "<|user|>\nHi</s><|assistant|>\nHé😀</s>"
    assert second.text == first.text + "<|user|>\n<\\/s></s><|assistant|>\nNo</s>"
    targets = [
        (row.text[row.loss_start : row.loss_end], row.is_last)
        for row in (first, second)
    ]
    assert targets == [("Hé😀", False), ("No", True)]
    example = expand_replies(turns_df, train_turn_end=True).orderBy("n_turns").first()
    assert example.text[example.loss_start : example.loss_end] == "Hé😀</s>"


def test_sample_conversations_round_trip(spark, sample):
    rows = pq.read_table(f"{sample}/conversations.parquet").to_pylist()
    assert_round_trip(spark, [tuple(row.values()) for row in rows])


def test_edge_case_conversations_round_trip(spark):
    assert_round_trip(
        spark,
        [
            *((1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
            (2, 0, "user", "never answered"),
            *[(3, 1, "assistant", "twice")] * 2,
            (3, None, "user", "no place"),
            (3, 1, None, "no role"),
            (None, 0, "assistant", "no conversation"),
            (4, 0, "assistant|>\n", "not a reply"),
            (5, 0, "assistant", generate_text(1, 200_000)),
            *((6, i, ("user", "assistant")[i % 2], str(i)) for i in range(301)),
        ],
    )
    assert_round_trip(spark, [])


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[ROLE ", " ]", "[END]", ("$x",))]
)
def test_control_strings_are_escaped_reversibly(spark, template):
    rng = random.Random(2)
    fragments = [*template.controls, *"<|>\\\\[]/s $\n", "<\\/s>", "INST]", "$1"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2000)]
    roles = [rng.choice([text, "assistant"]) for text in reversed(texts)]
    rows = [(i // 4, i, *message) for i, message in enumerate(zip(roles, texts))]
    assert_round_trip(spark, rows, template=template)
    escaped = (
        create_turns_df(spark, rows).select(template.escape(col("text"))).collect()
    )
    assert not any(
        control in text for (text,) in escaped for control in template.controls
    )


def test_long_conversation_is_distributed_across_partitions(spark):
    examples_df = expand_replies(
        create_turns_df(spark, [(1, i, "assistant", "ok") for i in range(400)])
    )
    partition_sizes = [
        count
        for _, count in examples_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400
    assert max(partition_sizes) < 200


def test_rejects_self_overlapping_marker():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="###")
