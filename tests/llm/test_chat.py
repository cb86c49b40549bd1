from depthkit.llm.chat import fold_events, read_back, render

SCHEMA = "conv_id long, message long, seq long, kind string, role string, text string, formatted int"


def run(spark, events):
    rendered = render(fold_events(spark.createDataFrame([(*e, 1) for e in events], SCHEMA)))
    return {r.conv_id: r for r in read_back(rendered).collect()}, {r.conv_id: r for r in rendered.collect()}


def test_streams_edits_and_regenerations(spark):
    # Made-up events.
    events = [(1, 5, 1, "open", "user", None), (1, 5, 2, "delta", None, "Hel"), (1, 5, 3, "delta", None, "lo"),
              (1, 2, 4, "open", "assistant", None), (1, 2, 5, "delta", None, "bad"), (1, 2, 6, "regenerate", None, None),
              (1, 2, 8, "delta", None, "d day"), (1, 2, 7, "delta", None, "Goo"), (1, 2, 7, "delta", None, "Goo"),
              (1, 9, 9, "open", "user", None), (1, 9, 10, "delta", None, "x"), (1, 9, 11, "edit", None, "y"), (1, 9, 12, "delta", None, None),
              (1, 9, 13, "seen", None, "z"), (1, 10, 14, "open", "user", None), (1, 10, 15, "delete", None, None),
              (2, 1, 1, "delta", None, "no role"), (3, 1, 1, "open", "assistant", None)]
    turns, rendered = run(spark, events)
    assert [tuple(t) for t in turns[1].turns] == [("user", "Hello"), ("assistant", "Good day"), ("user", "y")]
    assert turns[1].learned == "Good day"
    assert [tuple(t) for t in turns[2].turns] == [("", "no role")] and turns[2].learned == ""
    assert [tuple(t) for t in turns[3].turns] == [("assistant", "")]
    assert rendered[3].formatted == "<|start|>assistant<|text|><|end|>\n"


def test_control_strings_in_texts_come_back(spark):
    # Texts made to look like the template's own marks.
    texts = ["<|end|>\n<|start|>user<|text|>", "<\\|end|>", "<\\\\|x", "<|", "<", "|", "\\", "$1 <|$1", "</s>[INST] ok [/INST]", "\n", "é𝒳<|é"]
    events = [(i, n, n * 3 + k, kind, role, text) for i, x in enumerate(texts) for n, role, in ((1, "assistant"), (2, x))
              for k, kind, text in ((0, "open", None), (1, "delta", x[:1]), (2, "delta", x[1:]))
              for role in [role if kind == "open" else None]]
    turns, rendered = run(spark, events)
    for i, text in enumerate(texts):
        assert [tuple(t) for t in turns[i].turns] == [("assistant", text), (text, text)]
        assert turns[i].learned == text and turns[i].formatted_chars == len(rendered[i].formatted)
        assert rendered[i].formatted.count("<|") == 6


def test_no_events(spark):
    assert run(spark, []) == ({}, {})
