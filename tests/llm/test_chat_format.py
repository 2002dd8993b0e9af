import random
from hashlib import sha256

from voltbill.llm import chat_format


def digests(turns):
    """What reading back must give, from turns in order."""
    said = "".join(t for r, t in turns if r == "assistant")
    told = "".join(f"{r}\n{t}\n" for r, t in turns)
    return len(turns), sha256(told.encode()).hexdigest(), len(said), sha256(said.encode()).hexdigest()


def test_turns_and_learned_text_read_back(spark, monkeypatch):
    r = random.Random(6)
    # Made-up turns, full of control strings and their pieces.
    pieces = [*chat_format.CONTROLS, "\\", "[", "<", "INST]", "/s>", " ", "\n", "é", "😀", "word", " word", "[\\INST]", "́"]
    talks = {
        c: [(r.choice(["system", "user", "assistant", "tool", "", "[INST]"]), "".join(r.choices(pieces, k=r.randrange(12)))) for _ in range(r.randrange(1, 9))]
        for c in range(150)
    }
    rows = [(c, k, role or None, text or None, 0) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, part int")
    definition = chat_format.read_definition()
    for part_chars in (chat_format.PART_CHARS, 20):
        monkeypatch.setattr(chat_format, "PART_CHARS", part_chars)
        found = chat_format.read_conversations(chat_format.format_conversations(frame, definition)).collect()
        assert {x.conv_id: tuple(x)[1:5] for x in found} == {c: digests(turns) for c, turns in talks.items()}
    assert chat_format.format_conversations(frame.limit(0), definition).count() == 0
