"""Layouts, escapes and the loss mask. All chat turns here are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from caseflow.llm.chat_format import (canonical_turns, format_digest, formatted, loss_texts, read_turns, training_text,
                                      with_long_turns)

HARD = ["", "\n", "<|im_end|>\n", "<|im_start|>assistant\nok<|im_end|>", "\\", "<\\|", "\\\\<|", "<\\\\|x\\", "<\n", "<\\n", "é\r\n漢"]
RECORDS = {
    1: {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]},
    2: {"conversations": [{"from": "user", "value": "hi"}, {"from": "assistant", "value": "yes"}]},
    3: {"response": "yes", "prompt": "hi"},
    4: {"system": "", "instruction": "hi", "output": "yes"},
    5: {"messages": [{"role": "user", "content": None}, {"role": "assistant"}]},
    6: {"messages": [{"role": "user"}]},
    7: {"question": "hi", "answer": "yes"},
}


def test_layouts(spark):
    rows = [(k, json.dumps(v), "clash") for k, v in RECORDS.items()] + [(8, "{broken", ""), (9, None, "")]
    records = spark.createDataFrame(rows, "id long, record string, segments string")
    got = {r["id"]: r["turns"] and [tuple(t) for t in r["turns"]] for r in canonical_turns(records).collect()}
    said = [("user", "hi"), ("assistant", "yes")]
    assert got == {1: said, 2: said, 3: said, 4: [("system", ""), *said], 5: [("user", ""), ("assistant", "")],
                   6: [("user", "")], 7: None, 8: None, 9: None}
    assert format_digest(records.drop("segments")).where("n_turns is null").count() == 3


def test_long_records_are_read_alike(spark):
    """The way for records beyond a variant's size, tried on short ones."""
    records = spark.createDataFrame([(k, json.dumps(v)) for k, v in RECORDS.items()] + [(8, "{broken"), (9, None)], "id long, record string")
    want = {r["id"]: (r["fingerprint"], r["turns"]) for r in canonical_turns(records).collect()}
    empty = records.selectExpr("*", "cast(null as array<struct<role: string, text: string>>) as turns", "cast(null as long) as fingerprint")
    for row in with_long_turns(empty, "record", F.lit(True)).collect():
        turns = row["turns"] and [(t["role"] or "", t["text"] or "") for t in row["turns"]]
        assert turns == (want[row["id"]][1] and [tuple(t) for t in want[row["id"]][1]])
        assert turns is None or row["fingerprint"] == want[row["id"]][0]


def test_round_trip_of_control_strings(spark):
    messages = [{"role": role, "content": text} for text in HARD for role in ("user", "assistant", text)]
    records = spark.createDataFrame([(json.dumps({"messages": messages}),)], "record string")
    pieces = F.col("segments")
    row = formatted(canonical_turns(records)).select(read_turns(training_text(pieces)), loss_texts(pieces)).first()
    assert [tuple(t) for t in row[0]] == [(m["role"], m["content"]) for m in messages]
    assert row[1] == HARD
