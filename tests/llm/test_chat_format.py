"""Formatted conversations parse back to their turns. All turns are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.chat_format import NotRecoverable, conversation_digests, format_turns, parse, render

PIECES = st.sampled_from(["</s>", "<s> ", " [/INST]", "[INST] ", "[TURN x] ", " [/TURN]", "<\\/s>", "\\", "<", "[", " ", "ok", "é\n"])
TEXTS = st.lists(PIECES, max_size=12).map("".join) | st.text(max_size=30)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "a ] b"]), TEXTS), max_size=5))
def test_any_turns_parse_back(turns):
    assert [t[:2] for t in parse("".join(render(r, t) for r, t in turns))] == turns


@given(st.sampled_from(["user", "assistant", "system"]), TEXTS)
def test_no_control_string_stands_inside_a_text(role, text):
    rendered = render(role, text)
    _, _, start, end = parse(rendered)[0]
    assert not re.search(r"</?s>|\[/?INST\]|\[/?TURN[ \]]", rendered[start:end])


def test_plain_text_is_not_escaped():
    assert render("user", "a < b [1]") == "[INST] a < b [1] [/INST]"


def test_broken_text_is_refused():
    with pytest.raises(NotRecoverable):
        parse("[INST] never closed")


def test_digests_cover_odd_rows(spark):
    long = "word </s> " * 50_000
    rows = [(1, 1, "assistant", "b</s>", 0), (1, 0, "user", None, 0), (2, 0, None, "", 0), (3, 0, "assistant", long, 0),
            (4, 0, "user", "same", 0), (4, 0, "user", "same", 0), (None, 0, "user", "x", 0)]
    given_rows = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    found = {r.conv_id: r for r in conversation_digests(format_turns(given_rows)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("user\n\nassistant\nb</s>\n") and found[1].loss_sha256 == digest("b</s>")
    assert found[2].turns_sha256 == digest("\n\n") and found[2].loss_chars == 0
    assert found[3].loss_chars == len(long) and found[3].loss_sha256 == digest(long)
    assert found[4].n_turns == 2 and found[None].n_turns == 1
    assert conversation_digests(format_turns(given_rows.limit(0))).count() == 0
