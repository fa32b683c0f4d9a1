"""Near-duplicate pairs and clusters against an exact all-pairs computation
on small made-up posts with copies, near copies, chains and short posts."""

import itertools

import numpy as np
from corpusprep.plans import setjoin
from corpusprep.plans.setjoin import connected_components

BASE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"


def _posts():
    words = BASE.split()
    rows = [
        (1, BASE),
        (2, BASE),                                   # exact copy of 1
        (3, " ".join(words[:-1] + ["phi"])),         # one word changed at the end
        (4, " ".join(words[:10] + ["zz"] + words[11:])),  # one word changed in the middle
        (5, "one two"),                               # too short
        (6, None),                                    # nothing left after cleaning
        (7, "completely different words make up this little post about cats"),
        (8, " ".join(words[:14])),                    # shorter prefix: Jaccard 12/18
        (9, BASE),                                    # third copy
        (10, "completely different words make up this little post about dogs"),
        (11, "completely different words make up this little post about dogs too"),
    ]
    return rows


def _shingles(text):
    w = text.split(" ")
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) >= 3 else None


def _exact_pairs(rows):
    sets = {pid: _shingles(t) for pid, t in rows if t is not None and _shingles(t)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            out[(a, b)] = j
    return out


def _social(spark):
    return spark.createDataFrame(_posts(), "post_id bigint, clean string")


def _components(sets, percent):
    """Smallest index of each set's group, from the overlaps of all pairs."""
    vocabulary = {g: k for k, g in enumerate(set().union(*sets))}
    incidence = np.zeros((len(sets), len(vocabulary)), np.float32)
    for k, s in enumerate(sets):
        incidence[k, [vocabulary[g] for g in s]] = 1
    sizes, both = incidence.sum(1), incidence @ incidence.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    label = np.arange(len(sets))
    while True:
        new = np.where(linked, label, len(sets)).min(1)
        if (new == label).all():
            return label
        label = new


def test_connected_components_chain(spark):
    edges = spark.createDataFrame([(5, 9), (9, 2), (2, 7), (11, 12)], "src bigint, dst bigint")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    assert got == {5: 2, 9: 2, 2: 2, 7: 2, 11: 11, 12: 11}


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(setjoin, "_stars", lambda edges, larger, stars=setjoin._stars: rounds.append(larger) or stars(edges, larger))
    nodes = [int(k) for k in np.random.default_rng(1).permutation(1000)]
    edges = spark.createDataFrame(list(itertools.pairwise(nodes)) + [(5000, 5000), (6000, 6001), (6001, 6000)], "src bigint, dst bigint")
    got = {r.node: r.label for r in setjoin.connected_components(edges).collect()}
    assert got == {k: 0 for k in range(1000)} | {5000: 5000, 6000: 6000, 6001: 6000}
    assert len(rounds) <= 30
