import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmill.llm import queries, repeats
from seriesmill.llm.induced_sorting import build_plcp_array, build_suffix_array
from tests.llm import brute_force
from tests.llm.tables import (
    collect_by_id,
    create_documents_df,
    generate_text,
    read_rows,
)


def assert_valid_suffix_array(data):
    array = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(array)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_array, [len(data), *suffix_array])
    ]
    assert build_plcp_array(array, suffix_array)[suffix_array].tolist() == expected_lcp


def assert_removal_matches_brute_force(result_df, texts, width):
    actual = {
        doc_id: ([tuple(span) for span in row.removed], row.kept)
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert actual == brute_force.remove_repeated_spans(texts, width)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 97, 255]), max_size=80).map(bytes))
def test_induced_sorting_handles_arbitrary_bytes(data):
    assert_valid_suffix_array(data)


@pytest.mark.parametrize(
    "data",
    [b"a" * 900, b"abaab" * 200, generate_text(1, 3_000, letters="abc").encode()],
    ids=len,
)
def test_induced_sorting_handles_constant_periodic_and_long_inputs(data):
    assert_valid_suffix_array(data)


def test_deduplicate_substrings_handles_edge_cases(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    texts = {
        -5: passage,
        1: f"x{passage[:99]}y",
        2: f"z{passage[:100]}w",
        3: passage[:100] + passage[200:300],
        4: "a" * 101,
        5: "é" * 300,
        6: None,
        7: "",
        8: long_text + long_text[1_000:150_000],
        9: long_text[:50],
        10: long_text[50:120],
        11: "ab" * 40_000,
        2**62: passage,
    }
    rows = [*texts.items(), (3, texts[3]), (4, None), (None, passage)]
    assert_removal_matches_brute_force(
        repeats.deduplicate_substrings(create_documents_df(spark, rows)), texts, 100
    )


def test_repeated_passages_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    actual = collect_by_id(queries.repeated_passages(spark, sample_dir))
    for doc_id, (spans, retained_bytes) in brute_force.remove_repeated_spans(
        texts, 100
    ).items():
        n_bytes = len(texts[doc_id].encode())
        assert actual[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
