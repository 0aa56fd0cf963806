"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.fingerprints import BottomK, sketch_from_hex, sketch_to_hex
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import get_physical_plan, collect_sorted_rows, table

SKETCHES = BottomK()


def shingles_of(text):
    words = split_words((text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def collect_estimates(spark, pairs):
    sketches_df = table(spark, pairs, "one string, other string").withColumns(
        {name: SKETCHES.sketch(F.col(name)) for name in ("one", "other")}
    )
    left, right = F.col("one"), F.col("other")
    metrics = (
        SKETCHES.resemblance(left, right),
        SKETCHES.containment(left, right),
        SKETCHES.distinct_shingles(left),
    )
    return sketches_df.select(*metrics).collect()


@pytest.mark.parametrize(
    ("n_words", "error"), [(100, 1e-12), (8000, 0.15)], ids=["exact", "estimated"]
)
def test_resemblance_containment_and_distinct_count(spark, n_words, error):
    words = generate_text(1, 2 * n_words).split()
    spans = [(0, 1), (0.2, 1.2), (0.5, 1.3), (0, 1.25), (0.3, 0.8), (1, 2)]
    pairs = [
        (
            " ".join(words[:n_words]),
            " ".join(words[int(a * n_words) : int(b * n_words)]),
        )
        for a, b in spans
    ]
    for texts, (resemblance, containment, count) in zip(
        pairs, collect_estimates(spark, pairs)
    ):
        left, right = map(shingles_of, texts)
        assert resemblance == pytest.approx(
            len(left & right) / len(left | right), abs=error
        )
        assert containment == pytest.approx(len(left & right) / len(left), abs=error)
        assert count == pytest.approx(len(left), rel=2 * error)


def test_estimates_for_blank_texts_and_extreme_size_differences(spark):
    pairs = [
        (None, " "),
        ("", "a"),
        ("a", None),
        ("A\n b", "a b"),
        ("a b", generate_text(1, 50_000)),
    ]
    assert list(map(tuple, collect_estimates(spark, pairs))) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
        (0, None, 1),
    ]


def test_merged_sketches_of_overlapping_parts_equal_full_text_sketch(spark):
    words = generate_text(2, 3004).split()
    parts = [" ".join(words[start : start + 104]) for start in range(0, 3000, 100)]
    full_sketch, merged_halves = (
        spark.range(1)
        .select(
            SKETCHES.sketch(F.lit(" ".join(words))),
            SKETCHES.merge(
                *(
                    SKETCHES.sketch(F.lit(" ".join(half)))
                    for half in (words[:1004], words[1000:])
                )
            ),
        )
        .first()
    )
    rows = [*((None, part) for part in parts + parts[:3]), (1, None)]
    merged_df = SKETCHES.merge_groups(
        documents(spark, rows), ["doc_id"], SKETCHES.sketch(F.col("text"))
    )
    assert collect_sorted_rows(merged_df) == [(None, full_sketch), (1, [])]
    assert merged_halves == full_sketch


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_sketches_round_trip_through_hex_without_python_udfs(spark, rows):
    sketches_df = documents(spark, rows).select(
        "text", SKETCHES.sketch(F.col("text")).alias("sketch")
    )
    result_df = sketches_df.withColumn(
        "back", sketch_from_hex(sketch_to_hex(F.col("sketch")))
    )
    actual = result_df.collect()
    assert len(actual) == len(rows) and "Python" not in get_physical_plan(result_df)
    for text, sketch, decoded in actual:
        assert sketch == decoded == sorted(set(sketch))
        assert len(sketch) == min(SKETCHES.k, len(shingles_of(text)))
