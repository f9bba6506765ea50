"""Repetition measures, benchmark hits and shards against plain Python."""

import math
import re
import struct
import zlib
from collections import Counter

import pytest
import xxhash

from feedbackforge.llm import decontamination, jobs, repetition, shards


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered(own: list, width: int) -> int:
    """Words in a string of `width` words that the text has twice."""
    strings = Counter(tuple(own[n : n + width]) for n in range(len(own) - width + 1))
    return len({n + k for n in range(len(own) - width + 1) if strings[tuple(own[n : n + width])] > 1 for k in range(width)})


def test_repetition(document_table, document_rows):
    expected = []
    for row in document_rows:
        text, own = row[1] or "", words(row[1])
        lines = [line for line in text.split("\n") if words(line)]
        longest = next((n for n in range(len(own) - 1, 0, -1) if covered(own, n)), 0) if len(own) < 1000 else None
        expected.append((row[0], len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), covered(own, 3), covered(own, 10), longest))
    found = repetition.judge_repetition(document_table).collect()
    shown = [(x.document.doc_id, x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words, x.n_covered, x.longest_repeat if x.n_words < 1000 else None) for x in found]
    assert sorted(shown, key=repr) == sorted(expected, key=repr)
    for x in found:
        assert x.base_failed == (x.n_words < 50 or 100 * x.n_repeat_words > 50 * x.n_words)
        assert not (x.kept and x.base_failed)


def test_repetitive_text_is_rejected(spark):
    from feedbackforge.session import ship_package

    ship_package(spark)
    fresh = " ".join(f"word{n}" for n in range(200))
    looped = " ".join(f"word{n % 60}" for n in range(90)) + " " + fresh  # made up: a passage that comes back
    rows = spark.createDataFrame([(1, fresh), (2, looped + " " + looped[:400])], "doc_id long, text string")
    assert {x.document.doc_id: x.kept for x in repetition.judge_repetition(rows).collect()} == {1: True, 2: False}


def benchmark_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("length", [2, 13])
@pytest.mark.parametrize("volume", [100, 64_000_000])
def test_contamination(spark, document_table, document_rows, length, volume, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", volume)
    items = [("b", document_rows[25][1]), ("a", "UNDER way market"), ("a", "no such words at all"), (None, "river"), ("c", None), ("d", " ... "), ("e", document_rows[25][1])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = []
    for name, text in items:
        own = benchmark_words(text)
        width = min(length, len(own))
        windows += [(name or "", own[n : n + width]) for n in range(len(own) - width + 1) if own]
    expected = []
    for row in document_rows:
        own, hit, names = benchmark_words(row[1]), set(), set()
        places = {}
        for width in {len(w) for _, w in windows}:
            for n in range(len(own) - width + 1):
                places.setdefault(tuple(own[n : n + width]), []).append(n)
        for name, window in windows:
            for n in places.get(tuple(window), ()):
                hit.update(range(n, n + len(window)))
                names.add(name)
        expected.append((row[0], len(own), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(own)))
    found = decontamination.find_contamination(document_table, benchmark, length).collect()
    assert sorted(((x.document.doc_id, x.n_words, x.n_hit, x["items"], x.contaminated) for x in found), key=repr) == sorted(expected, key=repr)


def test_shards_move_only_to_the_new_one(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    both = rows.select(shards.jump_shard(rows.doc_id, 24).alias("a"), shards.jump_shard(rows.doc_id, 25).alias("b")).collect()
    assert all(x.a == x.b or x.b == 24 for x in both)
    assert 600 < sum(x.a != x.b for x in both) < 1000
    sizes = Counter(x.a for x in both)
    assert set(sizes) == set(range(24)) and min(sizes.values()) > 700


def test_shards_follow_the_jumps(spark):
    """Against the same jumps in plain Python."""

    def shard(key, shards):
        at, following = 0, 0
        while following < shards:
            at = following
            chained = xxhash.xxh64_intdigest(struct.pack("<q", at), xxhash.xxh64_intdigest(struct.pack("<q", key), 42))
            following = math.floor((at + 1) / (((chained >> 33) + 1) / (1 << 31)))
        return at

    keys = [0, 1, -1, 2**62, *range(1000, 1300)]
    rows = spark.createDataFrame([(x,) for x in keys], "doc_id long")
    assert [x.shard for x in shards.assign_shards(rows, 24).collect()] == [shard(x, 24) for x in keys]


def test_slots_have_no_gaps(document_table, document_rows):
    sharded = shards.assign_shards(document_table, 5)
    found = shards.shard_slots(sharded.withColumn("tie", sharded.text)).collect()
    assert len(found) == len(document_rows)
    slots = {}
    for x in found:
        slots.setdefault(x.shard, []).append(x.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert shards.shard_slots(sharded.limit(0).withColumn("tie", sharded.text)).count() == 0


def test_slots_keep_the_columns_of_the_caller(document_table):
    """Also those named like a column that the numbering needs itself."""
    mine = {name: f"my {name}" for name in ("part", "inside", "offset", "row", "slot")}
    rows = shards.assign_shards(document_table, 5).selectExpr("*", "text as tie", *(f"'{value}' as {name}" for name, value in mine.items()))
    found = shards.shard_slots(rows)
    assert found.columns == [x for x in rows.columns if x != "slot"] + ["slot"]
    assert {tuple(x) for x in found.select("part", "inside", "offset", "row").distinct().collect()} == {("my part", "my inside", "my offset", "my row")}
    assert found.where("slot is null").count() == 0


def test_shard_job_against_plain_python(spark, document_table, document_rows, tmp_path):
    document_table.write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.shard_documents(spark, str(tmp_path), 5).collect()
    expected = [(row[0], len((row[1] or "").encode()) + 8, zlib.crc32((row[1] or "").encode())) for row in document_rows]
    assert sorted(((x.doc_id, x.size, x.text_crc32) for x in found), key=repr) == sorted(expected, key=repr)
    assert all(x.law == "key" and x.grown_shard in (x.shard, 5) for x in found)
    slots = Counter((x.shard, x.slot) for x in found)
    sizes = Counter(x.shard for x in found)
    assert slots == Counter((shard, slot) for shard, size in sizes.items() for slot in range(size))
