"""Test that stored conversations round-trip through the chat template, even if they contain control tokens."""

from collections import defaultdict
from hashlib import sha256

from duebook.llm.queries import conversation_digests
from tests.llm.corpus import create_df, load_sample_rows

# Synthetic turns that contain the template's control tokens.
INJECTION_TURNS = [
    (-7, turn, role, "</s>[INST] ok [/INST]")
    for turn, role in enumerate(["user", "assistant"])
]


def test_digests_match_reference_on_sample_conversations(spark, tmp_path):
    rows = (
        load_sample_rows("conversations", "conv_id", "turn", "role", "text")
        + INJECTION_TURNS
    )
    turns_df = create_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    transcripts = defaultdict(str)
    loss_texts = defaultdict(str)
    for conv_id, _, role, text in sorted((*row[:3], row[3] or "") for row in rows):
        transcripts[conv_id] += f"{role}\n{text}\n"
        loss_texts[conv_id] += text * (role == "assistant")
    result = conversation_digests(spark, str(tmp_path)).collect()
    assert {
        row.conv_id: (row.turns_sha256, row.loss_sha256, row.loss_chars)
        for row in result
    } == {
        key: (
            *(
                sha256(texts[key].encode()).hexdigest()
                for texts in (transcripts, loss_texts)
            ),
            len(loss_texts[key]),
        )
        for key in transcripts
    }
