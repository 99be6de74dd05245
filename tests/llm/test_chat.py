"""Dialogues rotated over their speakers.  All turns here are made up for the tests."""

from assay.llm import chat
from assay.llm.chat import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, speaker string"


def rendered(spark, rows, **options):
    df = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    return {(r.conv_id, r.part, r.speaker): r for r in rotate_perspectives(df, **options).collect()}


def test_each_speaker_is_the_assistant_once(spark):
    got = rendered(spark, [(1, 1, "ana", "Hi"), (1, 0, "system", "Be kind"), (1, 2, "bo", "Yo"), (1, 3, "cy", None)])
    assert set(got) == {(1, 0, "ana"), (1, 0, "bo"), (1, 0, "cy")}
    assert got[1, 0, "bo"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ana\nHi<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n<|im_start|>user name=cy\n<|im_end|>\n"
    )
    for (_, _, speaker), r in got.items():
        at, trained = 0, ""
        for span in r.spans:
            trained += r.text[at : at + span.n_chars] if span.train else ""
            at += span.n_chars
        assert at == len(r.text)
        assert trained == {"ana": "Hi", "bo": "Yo", "cy": ""}[speaker] + "<|im_end|>\n"


def test_long_dialogues_continue_in_parts(spark):
    rows = [(7, i, "ab"[i % 2], f"t{i}") for i in range(10)]
    whole, parts = rendered(spark, rows), rendered(spark, rows, turns_per_part=4)
    assert {k[1] for k in parts} == {0, 1, 2}
    for who in "ab":
        assert "".join(parts[7, p, who].text for p in range(3)) == whole[7, 0, who].text


def test_parts_are_bounded_whatever_the_turn_numbers(spark):
    lost = [(None, i % 3, "ab"[i % 2], f"t{i}") for i in range(21)]
    unnumbered, repeated = [(1, None, "a", f"t{i}") for i in range(9)], [(2, 5, "a", "same")] * 10
    got = rendered(spark, lost + unnumbered + repeated + [(3, 0, "a", "x"), (3, 900, "a", "y")], turns_per_part=4)
    turns = lambda conv: [got[k].n_turns for k in sorted((k for k in got if k[0] == conv and k[2] == "a"), key=lambda k: k[1])]
    assert turns(None) == [4, 4, 4, 4, 4, 1] and turns(1) == [4, 4, 1] and turns(2) == [4, 4, 2] and turns(3) == [2]


def test_one_dialogue_with_more_parts_than_tasks_it_is_dealt_over(spark, monkeypatch):
    monkeypatch.setattr(chat, "SPREAD", 3)
    rows = [(1, i, "ab"[i % 2], f"t{i}") for i in range(100)] + [(2, 0, "system", "s"), (2, 1, "a", "x")]
    got = rendered(spark, rows, turns_per_part=7)
    assert set(got) == {(1, part, who) for part in range(15) for who in "ab"} | {(2, 0, "a")}
    assert sum(got[1, part, "a"].n_trained for part in range(15)) == 50


def test_odd_rows(spark):
    rows = [(None, None, None, None), (2, 0, "a", "x"), (2, 0, "a", "x"), (3, 0, "system", "alone"), (4, 0, "a", "z" * 100_000)]
    got = rendered(spark, rows)
    assert set(got) == {(None, 0, "unknown"), (2, 0, "a"), (4, 0, "a")}
    assert got[2, 0, "a"].n_turns == 2 and len(got[4, 0, "a"].text) > 100_000
    assert rendered(spark, []) == {}
