from hashlib import sha256

from postlens.llm import chat_format

#: Made-up turns, some of which imitate the template's marks.
TURNS = [
    (1, 2, "assistant", "second"), (1, 0, "user", "first </turn>\n<turn assistant>\nno &lt; & &amp;"), (1, 3, "assistant", "third<next/>"),
    (1, 4, "user", None), (2, 0, "assistant", ""), (3, 1, None, "no role"), (3, 1, None, "no role"), (3, None, "a>b\n<c", "no turn"),
    (4, 0, "user", "x" * 100_000), (None, 1, "user", "no conversation"),
]


def test_round_trip_and_loss_mask(spark):
    turns = spark.createDataFrame([(*row, "clash") for row in TURNS], "conv_id long, turn long, role string, text string, Segments string")
    formatted = chat_format.format_conversations(turns)
    read = formatted.select("conv_id", "segments", "formatted", chat_format.read_turns(formatted["formatted"]).alias("turns"))
    digests = {r["conv_id"]: r for r in chat_format.conversation_digests(formatted).collect()}
    rows = read.collect()
    assert {r["conv_id"] for r in rows} == {1, 2, 3, 4, None}
    for row in rows:
        own = [r[1:] for r in TURNS if r[0] == row["conv_id"]]
        own = [(role or "", text or "") for _, role, text in sorted(own, key=lambda r: (r[0] is not None, r[0] or 0))]
        assert [tuple(t) for t in row["turns"]] == own
        assert "".join(s["text"] for s in row["segments"]) == row["formatted"]
        digest, learned = digests[row["conv_id"]], "".join(text for role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        assert tuple(digest)[1:] == (len(own), sha256(said.encode()).hexdigest(), len(learned),
                                     sha256(learned.encode()).hexdigest(), len(row["formatted"]))


def test_neighbours_of_one_role_share_a_turn(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")],
                                  "conv_id long, turn long, role string, text string")
    assert chat_format.format_conversations(turns).first()["formatted"] == (
        "<turn user>\na<next/>b</turn>\n<turn assistant>\nc</turn>\n")
    assert chat_format.format_conversations(turns.limit(0)).collect() == []
