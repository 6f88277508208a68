import re
from collections import defaultdict

import numpy as np
import pytest

from nestload.llm.mixing import mix_sources, repeat_copies, share_out, tilted_rates
from tests.llm.rows import corpora


def test_targets_share_all_words_below_their_caps():
    sizes = {"a": 10, "b": 1000, "c": 0, None: 500}
    targets = share_out(sizes, (5, 2, 1))
    assert targets["a"] == 30 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(1510)
    assert targets["b"] / targets[None] == pytest.approx(2 / 5)


def test_rates_meet_both_constraints():
    size, count = np.array([1.0, 10, 500, 20_000]), np.array([7, 100, 40, 1])
    for share in (0.01, 0.4, 1, 2.9):
        rate = tilted_rates(size, count, share)
        assert count @ rate == pytest.approx(share * count.sum())
        assert (count * size) @ rate == pytest.approx(share * (count @ size))


def test_every_source_comes_near_its_target(spark):
    for _, docs in corpora(spark):
        rows = mix_sources(docs, (5, 2, 1)).collect()
        assert len(rows) == docs.count()
        taken, target, longest = defaultdict(int), {}, defaultdict(int)
        for r in rows:
            assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
            assert 0 <= r["copies"] <= 3
            taken[r["source"]] += r["copies"] * r["size"]
            target[r["source"]] = r["target"]
            longest[r["source"]] = max(longest[r["source"]], r["size"])
        for source, words in target.items():
            assert abs(taken[source] - words) <= max(0.02 * words, longest[source] / 2)


def test_reruns_agree_and_copies_repeat_rows(spark):
    docs = next(corpora(spark))[1]
    first, again = mix_sources(docs, (1, 2)), mix_sources(docs.repartition(5), (1, 2))
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    assert repeat_copies(first).count() == sum(r["copies"] for r in first.collect())
