import random

import numpy as np
import pyarrow as pa
from seriesmill.llm.blocks import TextBlock
from seriesmill.llm.minhash import CirculantMinHash
from seriesmill.llm.near_duplicates import find_near_duplicates
from tests.llm import brute_force
from tests.llm.tables import (
    collect_by_id,
    create_documents_df,
    generate_text,
    generate_words,
)


def assert_groups_match_brute_force(result_df, texts):
    actual = collect_by_id(result_df)
    expected = brute_force.find_near_duplicate_groups(texts)
    assert {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in actual.items()
    } == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual.values())


def test_signatures_use_circulant_shifts_and_estimate_jaccard_similarity():
    minhash = CirculantMinHash(universe=1 << 16)
    initial_perm, shifted_perms = minhash.permutations()
    base_perm = shifted_perms[:, 0]
    assert sorted(initial_perm) == sorted(base_perm) == list(range(1 << 16))

    words = generate_words(1, 404)
    block = TextBlock(
        pa.table(
            {
                "text": [
                    " ".join(doc_words).encode()
                    for doc_words in (words[:304], words[100:])
                ]
            }
        )
    )
    shingle_sets = minhash.shingle_sets(block)
    left_signature, right_signature = (
        minhash.signature(shingles, initial_perm, shifted_perms)
        for shingles in shingle_sets
    )
    assert left_signature.tolist() == [
        np.roll(base_perm, -shift)[initial_perm[shingle_sets[0] % (1 << 16)]].min()
        for shift in range(240)
    ]
    assert abs((left_signature == right_signature).mean() - 0.5) < 0.1


def test_handles_edge_case_rows_transitive_matches_and_similarity_threshold(spark):
    base_words = generate_words(1, 104)
    chain_words = generate_words(2, 300)
    long_text = generate_text(3, 60_000)
    texts = {
        1: " ".join(base_words),
        2: " ".join(base_words[:79]),
        3: " ".join(base_words[26:]),
        4: None,
        5: "",
        6: " \n\t",
        7: "Two  WORDS",
        8: "two\nwords",
        9: "two words more",
        10: "École",
        11: "école",
        12: long_text,
        -(2**62): long_text[2_000:],
        **{
            100 - step: " ".join(chain_words[10 * step : 10 * step + 104])
            for step in range(20)
        },
    }
    rows = [*texts.items(), (7, texts[7]), (1, None), (None, texts[1])]
    assert_groups_match_brute_force(
        find_near_duplicates(create_documents_df(spark, rows)), texts
    )
    groups = brute_force.find_near_duplicate_groups(texts)
    assert (groups[2][1], groups[3][1], groups[100][1]) == (1, 3, 81)
