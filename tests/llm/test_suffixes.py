"""Test induced sorting against `sorted`, and byte deduplication against brute-force counts."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pytest

from examlake.llm import anchors, queries, suffixes
from examlake.llm.external import RankQueue, SpillAllocator
from examlake.llm.induction import sorted_suffixes
from examlake.llm.suffixes import ShardingConfig, remove_repeated_bytes
from tests.comparison import run_duckdb
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    bag,
    make_documents,
    generate_text,
)

OUTPUT_COLUMNS = ("n_bytes", "n_removed", "removed_spans", "kept")


def brute_force_span_dedup(rows, length):
    """Yield the document ID, byte count, removed spans and retained bytes for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        keep_mask = bytearray([1]) * len(text)
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                keep_mask[pos : pos + length] = bytes(length)
        runs = (
            list(run)
            for is_kept, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not is_kept
        )
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        yield row[0], len(text), spans, bytes(compress(text, keep_mask))


def collect_results(result):
    rows = result.select("doc_id", *OUTPUT_COLUMNS).collect()
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in rows)
    return bag(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed_spans)), r.kept) for r in rows
    )


@pytest.mark.parametrize("memory_bytes", [600, 1 << 20])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 26])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, alphabet, memory_bytes):
    rng = random.Random(alphabet)
    for size in (1, 2, 7, 60, 250):
        symbols = [rng.randint(1, alphabet) for _ in range(size)]
        for text in (symbols, symbols * 3, symbols[:5] * 40 + symbols, sorted(symbols)):
            text = [*text, 0]
            suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
            pairs = zip(suffix_array, suffix_array[1:])
            lcp_array = [
                0,
                *(len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairs),
            ]
            allocator = SpillAllocator(str(tmp_path), memory_bytes)
            blocks = sorted_suffixes(np.array(text, np.int32), alphabet + 1, allocator)
            assert np.hstack([*blocks]).tolist() == [suffix_array, lcp_array]


def test_external_sort_of_large_shard_limits_peak_memory(tmp_path):
    text = np.frombuffer(
        (generate_text("large", 25_000) * 2).encode() + b"\0", np.uint8
    )
    digests, peaks = [], []
    for allocator in (
        SpillAllocator(None, 1 << 30),
        SpillAllocator(str(tmp_path), 1 << 17),
    ):
        digest = hashlib.sha256()
        tracemalloc.start()
        for block in sorted_suffixes(text, 256, allocator):
            digest.update(np.column_stack(block))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        digests.append(digest.digest())
    assert digests[0] == digests[1] and peaks[1] < peaks[0] / 8
    assert not list(tmp_path.iterdir())


def test_rank_queue_raises_on_missing_priority_and_reads_spill_files(tmp_path):
    queue = RankQueue(6, SpillAllocator(str(tmp_path), 256))
    queue.push(np.array([0, 2, 3, 5]), np.array([10, 12, 13, 15]))
    assert queue.pop().tolist() == [10]
    with pytest.raises(LookupError, match="priority 1"):
        queue.pop()
    queue.push(np.array([1, 4]), np.array([11, 14]))
    assert [queue.pop().tolist() for _ in range(3)] == [[11], [12, 13], [14, 15]]


def test_edge_case_rows_and_repeat_patterns_match_brute_force(spark, either_plan):
    passage = generate_text("passage", 80)
    accented = generate_text("accents", 60, "de")
    texts = [
        f"A{passage[:200]}B",
        f"C{passage[:200]}D {passage[250:449]}E",
        f"F{passage[250:449]}G",
        "x" * 200,
        "y" * 201,
        "ab" * 70_000,
        f"{generate_text('own', 50)}|{generate_text('own', 50)}!",
        f"1{accented}ä",
        f"2{accented}ö",
        generate_text("long", 40_000)[65_400:65_700],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = remove_repeated_bytes(make_documents(spark, rows))
    assert collect_results(result) == bag(brute_force_span_dedup(rows, 200))
    assert_extra_columns_preserved(result, *OUTPUT_COLUMNS)
    text_by_id = dict(result.select("doc_id", "text").collect())
    assert [text_by_id[doc_id] for doc_id in (0, 2, 3, 4, 9001)] == [
        "AB",
        texts[2],
        texts[3],
        "",
        None,
    ]
    assert text_by_id[7] == "1\N{REPLACEMENT CHARACTER}"


def test_skewed_passage_is_split_and_sorted_on_disk(
    spark, as_if_large, tmp_path, written_plans
):
    passage = generate_text("crowd", 5)
    rng = random.Random(0)
    affix_pairs = [
        ["".join(rng.choices("ab", k=25)) for _ in range(2)] for _ in range(150)
    ]
    rows = list(
        enumerate(
            [passage.join(pair) for pair in affix_pairs]
            + [generate_text("copy", 20)] * 150
        )
    )
    sharding = ShardingConfig(
        shard_bytes=6000, memory_bytes=20_000, spill_dir=str(tmp_path / "spill")
    )
    result = remove_repeated_bytes(make_documents(spark, rows), 30, sharding)
    assert collect_results(result) == bag(brute_force_span_dedup(rows, 30))
    assert any(name.startswith("crowded") for name, _ in written_plans)
    assert list((tmp_path / "spill").iterdir()) == []


def test_hash_collisions_cause_no_false_positives_or_negatives(spark, monkeypatch):
    monkeypatch.setattr(anchors, "_MULTIPLIER", np.uint64(1 << 62))
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)]
    assert collect_results(
        remove_repeated_bytes(make_documents(spark, rows), 7)
    ) == bag(brute_force_span_dedup(rows, 7))


def test_shared_passage_detection_uses_suffix_array(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "sorted_suffixes", lambda *_: ())
    rows = [
        (doc_id, f"{doc_id}{generate_text('shared', 60)}{doc_id}")
        for doc_id in range(2)
    ]
    assert bag(remove_repeated_bytes(make_documents(spark, rows)), "n_removed") == {
        (0,): 2
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents(spark, [])).collect() == []


def test_repeated_bytes_query_matches_brute_force(spark, small_dir):
    rows = (
        run_duckdb("SELECT doc_id, text FROM documents", small_dir).to_pandas().values
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_span_dedup(rows, 200)
    ]
    assert bag(queries.repeated_bytes(spark, small_dir), "*") == bag(expected)
    assert any(0 < n_removed < size for _, size, n_removed, _, _ in expected)
