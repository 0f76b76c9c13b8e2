"""Near copies in a group whose members lie around the threshold, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from lakecensus.llm import near_copies


def components_of(texts, like):
    """Smallest number of each text's component, by comparing shingle sets one by one."""
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i:i + like.words]) for i in range(len(words) - like.words + 1)})
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) * 100 >= like.percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(texts))]


@pytest.mark.parametrize("edits", [(1, 6), (3, 5), (4, 4)])
def test_members_just_under_the_threshold(spark, edits):
    # Made-up texts: copies of one text with words replaced at places that some of them share.
    rng = random.Random(sum(edits))
    base = [f"w{i}" for i in range(120)]
    texts = []
    for copy in range(150):
        words = base[:]
        for place in rng.sample(range(0, 120, 4), rng.randint(*edits)):
            words[place] = rng.choice([f"x{copy}", "same"])
        texts.append(" ".join(words))
    like = near_copies.Likeness(3, 85)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.find_components(docs, like).collect()}
    expected = components_of(texts, like)
    assert len(set(expected)) > 1 and [found[i] for i in range(len(texts))] == expected
