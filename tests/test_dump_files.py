"""Raw dump files are read element by element, keeping each record's JSON."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid

import pytest
from harvestlens.session import shared_dir
from harvestlens.sources.dumps import read_json_dumps


def test_json_line_dumps_number_records_per_file(spark):
    from harvestlens.sources.dumps import read_json_line_dumps

    folder = f"{shared_dir(spark)}/tests/lines-{uuid.uuid4().hex[:8]}".removeprefix("file:")
    os.makedirs(folder)
    # Made-up dump records, one per line.
    records = [{"product_name": f"p{i}", "price": i + 1} for i in range(5)]
    with open(f"{folder}/market_data.jsonl", "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(r, ensure_ascii=False) for r in records))
    rows = sorted(read_json_line_dumps(spark, [folder]).collect(), key=lambda r: r.record_no)
    assert [(r.dump_file, r.record_no) for r in rows] == [("market_data.jsonl", i) for i in range(5)]
    assert [json.loads(r.payload) for r in rows] == records


def spans(text):
    """Each element's text in a JSON array, by the standard library's decoder."""
    decoder, at, found = json.JSONDecoder(), text.index("[") + 1, []
    while True:
        while text[at] in " \t\r\n,":
            at += 1
        if text[at] == "]":
            return found
        _, end = decoder.raw_decode(text, at)
        found.append(text[at:end])
        at = end


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of 1500 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "1500", "spark.sql.files.openCostInBytes": "1"}
    old = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


def test_one_file_is_split_at_any_place(spark, small_blocks, tmp_path):
    rng = random.Random(8)
    # Made-up values with everything that could be mistaken for a border.
    texts = ["a,b", '"', "\\", '\\"', "],[", "}{", "苹果, 梨\n", "", ",", "x" * 900, '\\\\",']

    def value(depth=0):
        kind = rng.randrange(7 if depth < 3 else 4)
        if kind < 2:
            return rng.choice(texts)
        if kind < 4:
            return rng.choice([None, True, -1.5e3, 7])
        if kind < 6:
            return {rng.choice(texts): value(depth + 1) for _ in range(rng.randrange(4))}
        return [value(depth + 1) for _ in range(rng.randrange(4))]

    records = [value() for _ in range(150)]
    files = {
        "one_line.json": json.dumps(records, ensure_ascii=False, separators=(",", ":")),
        "sub/many_lines.json": "\n " + json.dumps(records, indent=3) + "\r\n\n",
        "single.json": "[ {} ]", "empty.json": "[ \n]", "number.json": "[1]",
    }
    (tmp_path / "sub").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    found = read_json_dumps(spark, str(tmp_path), [*files, "missing.json"], piece_bytes=400).collect()
    want = {(name, k, own) for name, text in files.items() for k, own in enumerate(spans(text))}
    assert len(found) == len(want) and {(r.dump_file, r.record_no, r.payload) for r in found} == want
