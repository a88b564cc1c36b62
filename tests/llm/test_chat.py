import hashlib

from quipu.llm import chat
from quipu.session import read_input
from tests.conftest import ODD

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows):
    talks = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    out = {}
    for conv, turns in talks.items():
        turns.sort()
        loss = "".join(t for _, _, r, t in turns if r == "assistant")
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for _, _, r, t in turns)), len(loss), sha(loss))
    return out


def digests(df):
    return {r["conv_id"]: tuple(r)[1:5] for r in chat.conversation_digests(df).collect()}


def test_round_trip_of_control_strings(spark):
    # Made-up turns that hold the template's own control strings and escapes.
    rows = [
        (1, 1, "assistant", "a<|end|>\n<|turn|>user<|text|>\\"),
        (1, 0, "user", "\\<\\|end|>\\\\<|"),
        (1, 2, "assistant", ""),
        (1, 3, "assistant", "😀 <<||\\n$1"),
        (2, 0, None, None),
        (2, 0, "user", "x"),
        (2, 0, "user", "x"),
        (2, None, "a<|text|>b", "y"),
        (None, 0, "user", "alone"),
        (3, 0, "assistant", "long " * 50000),
        (-7, 0, "assistant", "</s>[INST] ok [/INST]"),
    ]
    assert digests(spark.createDataFrame(rows, SCHEMA)) == expected(rows)


def test_same_role_turns_share_an_opening(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    got = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), "conv_id", "turn", "role", "text").first()
    assert got["formatted"] == "<|turn|>user<|text|>a<|part|>b<|end|>\n<|turn|>assistant<|text|>c<|end|>\n"
    assert [p["text"] for p in got["pieces"] if p["trained"]] == ["c"]


def test_odd_rows_and_empty_table(spark):
    df = read_input(spark, ODD, "conversations")
    assert digests(df) == expected([tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()])
    assert digests(spark.createDataFrame([], SCHEMA)) == {}
