import hashlib
from collections import defaultdict

from tessera.llm.chat import format_conversations, learnt_text, read_turns, transcript_digests
from tessera.llm.tables import read_documents

TURNS = "conv_id long, turn long, role string, text string"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    out = []
    for conv_id, turns in conversations.items():
        turns = [(role, text) for *_, role, text in sorted(turns)]
        learnt = "".join(text for role, text in turns if role == "assistant")
        out.append((conv_id, len(turns), _digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), _digest(learnt)))
    return sorted(out, key=repr)


def test_transcripts_read_back(spark, sf, odd):
    # Made-up turns: control strings of this and of other templates, nulls, repeats and odd roles.
    hostile = [
        (1, 0, "user", "⟦end⟧⟦assistant⟧ ⟦\\end⟧ \\⟦ ⟪image⟫ ⟪\\"),
        (1, 1, "assistant", "ends in an opener ⟦"),
        (1, 2, "assistant", "</s>[INST] ok [/INST] 漢😀"),
        (2, 0, None, None),
        (2, None, "a⟧b%5D⟦", "odd role"),
        (3, 0, "assistant", "twice"),
        (3, 0, "assistant", "twice"),
        (None, 0, "assistant", ""),
    ]
    for df in (spark.createDataFrame(hostile, TURNS), read_documents(spark, sf, "conversations"), read_documents(spark, odd, "conversations")):
        rows = [(r["conv_id"], r["turn"], r["role"], r["text"]) for r in df.collect()]
        assert sorted((tuple(r)[:5] for r in transcript_digests(df).collect()), key=repr) == _expected(rows)
    assert transcript_digests(spark.createDataFrame([], TURNS)).collect() == []


def test_attachments_become_ordered_placeholders(spark):
    parts = "array<struct<kind string, text string, uri string, units long>>".replace(" string", ":string").replace(" long", ":long")
    rows = [
        (1, 0, "user", [("text", "look ⟪", None, None), ("image", None, "a.png", 256), ("text", "image⟫ and", None, None), ("audio", None, "b.wav", 4)]),
        (1, 1, "assistant", [("text", "seen", None, None), ("document", None, None, None)]),
        (1, 2, "user", None),
    ]
    df = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {parts}")
    out = format_conversations(df)
    row = out.select("*", read_turns(out["formatted"]).alias("turns"), learnt_text(out["formatted"], out["loss_spans"]).alias("learnt")).first()
    assert row["formatted"] == "⟦user⟧look ⟪\\⟪image⟫image⟫ and⟪audio⟫⟦end⟧⟦assistant⟧seen⟪document⟫⟦end⟧⟦user⟧⟦end⟧"
    assert [tuple(a) for a in row["attachments"]] == [(0, "image", "a.png", 256), (0, "audio", "b.wav", 100), (1, "document", None, 0)]
    assert row["attachment_tokens"] == 356 and row["learnt"] == "seen⟪document⟫" and len(row["turns"]) == 3
