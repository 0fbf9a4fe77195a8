"""Co-authorship scores against a NumPy principal-component computation."""

from __future__ import annotations

import numpy as np

from billtrail.operators.coauthors import ideology_scores


def test_scores_match_numpy(spark):
    # Made-up authorship: six members, eight bills.
    bills = {"HB1": ["A", "B", "C"], "HB2": ["A", "B"], "HB3": ["D", "E"], "HB4": ["D", "E", "F"],
             "HB5": ["A", "F"], "HB6": ["C"], "HB7": ["B", "C", "D"], "HB8": ["E", "F", "A", "Ghost"]}
    rows = [(b, "89R", n, "Author") for b, names in bills.items() for n in names]
    authors = spark.createDataFrame(rows, "bill_id string, leg_id string, author string, author_type string")
    party = {"A": "D", "B": "D", "C": "D", "D": "R", "E": "R", "F": "R"}
    contacts = spark.createDataFrame([(n, "89", "HD", p) for n, p in party.items()],
                                     "author_id string, leg_id string, district_type string, party string")
    got = {r["Author"]: r for r in ideology_scores(authors, contacts, "89R", "House").collect()}

    names = sorted(party)
    m = np.zeros((len(names), len(names)))
    for members in bills.values():
        kept = [n for n in members if n in party]
        for a in kept:
            for b in kept:
                m[names.index(a), names.index(b)] += 1
    centred = m - m.mean(axis=0)
    _, vecs = np.linalg.eigh(np.cov(centred, rowvar=False))
    comps = vecs[:, ::-1][:, :2]
    for j in range(2):
        if comps[np.abs(comps[:, j]).argmax(), j] < 0:
            comps[:, j] *= -1
    scores = centred @ comps
    scaled = (scores - scores.min(axis=0)) / (scores.max(axis=0) - scores.min(axis=0)) * 100
    assert set(got) == set(names)
    for i, n in enumerate(names):
        assert got[n]["party"] == party[n]
        assert abs(got[n]["Influence"] - scaled[i, 0]) < 1e-6
        assert abs(got[n]["Ideology"] - scaled[i, 1]) < 1e-6
