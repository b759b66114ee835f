"""Near copies against brute force, among texts that share a long passage. All texts are made up for the test."""

from __future__ import annotations

import random

from kontora.llm.ngram_join import link_documents


def test_links_equal_brute_force_beside_a_shared_passage(spark):
    rng = random.Random(8)
    draw = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(300)) for _ in range(n)]
    passage, texts = draw(60), []
    for copies in [1] * 40 + [2, 3, 5, 90]:
        own = draw(70) + passage
        for _ in range(copies):
            changed = list(own)
            for _ in range(rng.randrange(5)):
                changed[rng.randrange(len(own))] = "new" + str(rng.randrange(10_000))
            texts.append(changed)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    least = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and least[i] != least[j]:
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = [new if x == old else x for x in least]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in link_documents(table).collect()} == dict(enumerate(least))
