"""Real landing folders: complete listings, and a gate that takes each file once."""

from __future__ import annotations

import os

from feedmart.schema import FEED_COLUMNS
from feedmart.sources import delivered
from feedmart.streaming.quality_gate import gate_result, start_quality_gate

HEADER = "|".join(h for _, h in FEED_COLUMNS)
# Made up for the test: a sound row, one with a negative profit, one with a bad country and postal code
SOUND = "1|SO1|2021-03-04|2021-03-05|Air|AB-1|Ann|Home|United States|Troy|New York|12180|East|P1|Desks|Oak|Desk|10|1|0|2"
LOSS = SOUND.removesuffix("|2") + "|-2"
ABROAD = SOUND.replace("United States", "USA").replace("12180", "1218")


def _deliver(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write(text)


def test_every_file_is_listed_with_the_reason_it_is_skipped(spark, scratch, monkeypatch):
    _deliver(scratch, "a.csv", f"{HEADER}\r\n{SOUND}\r\n \n{LOSS}")
    _deliver(scratch, "_hidden.csv", f" {HEADER}\n{SOUND}\n")
    _deliver(scratch, ".dot.csv", "A|B\n1|2\n1|2|3\n")
    _deliver(scratch, "empty.csv", "")
    _deliver(scratch, "blank.csv", "\n")
    _deliver(scratch, "note.CSV", "x")
    os.mkdir(f"{scratch}/folder.csv")
    columns = HEADER.split("|")
    got = {r.file_name: tuple(r)[1:] for r in delivered.folder_manifest(delivered.read_folder(spark, scratch)).collect()}
    assert got == {
        "a.csv": (os.path.getsize(f"{scratch}/a.csv"), columns, "read", None, 2), "_hidden.csv": (os.path.getsize(f"{scratch}/_hidden.csv"), columns, "read", None, 1),
        ".dot.csv": (14, ["A", "B"], "skipped", "long_row", None), "empty.csv": (0, [], "skipped", "empty", None), "blank.csv": (1, [""], "read", None, 0),
    }


def test_lines_are_whole_over_the_borders_of_chunks(scratch, monkeypatch):
    monkeypatch.setattr(delivered, "CHUNK", 7)
    text = "é|x\n\nlonger than a chunk\nlast"
    _deliver(scratch, "a.csv", text)
    [file] = delivered._list(scratch, ".csv")
    rows = [r for b in delivered._lines(f"file:{scratch}", file) for r in b.to_pylist()]
    assert [(r["line_no"], r["line"]) for r in rows] == list(enumerate(text.split("\n")))


def test_an_empty_folder_has_no_lines(spark, scratch):
    assert delivered.read_folder(spark, scratch).count() == 0


def test_the_gate_takes_each_file_once_over_restarts(spark, scratch):
    run = lambda: start_quality_gate(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    result = lambda: {(r.file_name, r.row_pos): (r.broken_rules, r.passed) for r in gate_result(spark, f"{scratch}/out").collect()}
    _deliver(f"{scratch}/landing", "b.csv", f"{HEADER}\n{SOUND}\n{LOSS}\n{SOUND}\n")
    _deliver(f"{scratch}/landing", "empty.csv", "")
    run()
    first = {("b.csv", 0): ([], True), ("b.csv", 1): (["Negative Profit Values"], False), ("b.csv", 2): ([], True)}
    assert result() == first
    _deliver(f"{scratch}/landing", "_a.csv", f"{HEADER}\n{ABROAD}\n")  # later, but first by name
    _deliver(f"{scratch}/landing", "short.csv", "Order ID|Country\nSO1|USA\n")  # rules without their columns don't apply
    run()
    run()
    assert result() == first | {("_a.csv", 0): (["Invalid Postal Codes", "Inconsistent Country Names"], False), ("short.csv", 0): (["Inconsistent Country Names"], False)}
    files = {r.file_name: r.reason for r in spark.read.parquet(f"{scratch}/out/files").collect()}
    assert files == {"b.csv": None, "empty.csv": "empty", "_a.csv": None, "short.csv": None}
