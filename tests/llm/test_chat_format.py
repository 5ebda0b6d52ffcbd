"""Chat formatting against plain Python. All conversations are made up for the tests."""
import hashlib
from dataclasses import replace

import pytest

from ledgerline.llm.chat_format import MARKED, Template, escape, format_conversations, formatting_report, locate_turn, read_marked, render_marked, unescape

TURNS = "conv_id long, turn long, role string, text string, piece string, start string"
TRICKY = ["", "<turn user>", "</turn>", "<\\/turn>", "<\\\\/turn> <\\turn", "a\n</turn>\n<turn assistant>\nb", "\\### Assistant: </turn> ok", "<", "\\", "x\n", "é漢😀"]


def rows_of(spark, *conversations):
    return spark.createDataFrame([(c, i, role, text, "x", "y") for c, turns in enumerate(conversations) for i, (role, text) in enumerate(turns)], TURNS)


def test_marked_turns_read_back_exactly():
    turns = [(role, text) for text in TRICKY for role in ("user", "assistant", "", "a>b\n", "tool call")]
    assert read_marked(render_marked(turns)) == turns
    for text in TRICKY:
        assert unescape(escape(text)) == text
        assert "<turn" not in escape(text) and "</turn" not in escape(text)


def test_report_sums_up_whole_conversations(spark):
    long = [("user" if i % 2 == 0 else "assistant", f"{i} " * 2000 + TRICKY[i % len(TRICKY)]) for i in range(300)]
    talks = [[("system", "s"), ("user", TRICKY[5]), ("assistant", TRICKY[6]), ("assistant", TRICKY[4])], long, [("user", None), (None, "t"), ("assistant", None)]]
    got = {r.conv_id: r for r in formatting_report(rows_of(spark, *talks)).collect()}
    assert set(got) == {0, 1, 2}
    for c, talk in enumerate(talks):
        talk = [(role or "", text or "") for role, text in talk]
        learned = "".join(text for role, text in talk if role == "assistant")
        assert got[c].n_turns == len(talk)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in talk).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert got[c].formatted_chars == len(render_marked(talk))


def template(name):
    """Templates with habits of their own, made inside a function so that Spark can send them to its workers."""

    def trimmed(turns):  # looks one turn back: the speaker is named only where it changes
        return "<s>" + "".join(("" if i and turns[i - 1][0] == role else f"[{role}] ") + text.strip() + "\n" for i, (role, text) in enumerate(turns))

    def closing(turns):  # ends every output with a mark, which the next turn replaces
        return "".join(f"{role}: {text}\n" for role, text in turns) + "</s>"

    def forgetful(turns):  # drops what earlier assistant turns said
        return "".join(f"{role}: {'...' if role == 'assistant' and i < len(turns) - 1 else text}\n" for i, (role, text) in enumerate(turns))

    return {"trimmed": trimmed, "closing": closing, "forgetful": forgetful}[name]


@pytest.mark.parametrize("name, lookback, rewrites", [("trimmed", None, False), ("trimmed", 1, False), ("closing", None, True), ("forgetful", None, True)])
def test_pieces_rebuild_the_output_of_any_template(spark, name, lookback, rewrites):
    render = template(name)
    talk = [("user", " hello "), ("assistant", "</s> it is"), ("assistant", "and more"), ("user", "</"), ("assistant", "done")]
    got = sorted(format_conversations(rows_of(spark, talk), Template(render, lookback)).collect(), key=lambda r: r.position)
    out = ""
    for row, (role, text) in zip(got, talk, strict=True):
        assert len(out) - row.rewritten == row.start
        out = out[:row.start] + row.piece
        assert row.piece[row.text_start:row.text_end].strip() == text.strip()
        assert row.in_loss == (role == "assistant")
    assert out == render(talk)
    assert any(r.rewritten for r in got) == rewrites


def test_the_marked_template_is_rendered_with_all_earlier_turns(spark):
    render = template("forgetful")
    talk = [("user", "hello"), ("assistant", "first"), ("user", "more"), ("assistant", "second")]
    got = sorted(format_conversations(rows_of(spark, talk), replace(MARKED, render=render)).collect(), key=lambda r: r.position)
    out = ""
    for row in got:
        out = out[:row.start] + row.piece
    assert out == render(talk)


def test_texts_that_a_template_leaves_out_or_repeats_have_no_span():
    assert locate_turn(lambda turns: "x" * len(turns), [], "user", "hi") == ("x", 0, None, None)
    assert locate_turn(lambda turns: "".join(t + t for _, t in turns), [], "user", "hi") == ("hihi", 0, None, None)


def test_repeated_turns_null_ids_and_empty_tables(spark):
    rows = [(None, 1, "assistant", "b"), (None, 1, "assistant", "b"), (None, None, "user", "a"), (None, 1, "assistant", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [r.piece.split("\n")[1] for r in format_conversations(turns).collect()] == ["a", "a", "b", "b"]
    assert formatting_report(turns).first().n_turns == 4
    assert formatting_report(turns.limit(0)).count() == 0
