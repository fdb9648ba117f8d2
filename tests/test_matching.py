"""Matching of people and of names. All people, addresses and names here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from carestar.jobs.partners import merge_mentioned_organizations
from carestar.operators.linkage import match_people, match_probabilities
from carestar.operators.names import near_names
from carestar.session import stager

PERSON = "key string, name string, phone string, zip string, age double, gender string, race string, birthdate string"
PARTS = ["ka", "lo", "mi", "ru", "se", "ta", "vo", "ne", "di", "pu"]


def made_up_people(rng: random.Random, households: int):
    """Two people of one phone and last name per household; most people have two addresses."""
    rows, same = [], set()
    for h in range(households):
        phone, last = f"555{h:07d}", "".join(rng.choices(PARTS, k=4))
        for p in range(2):
            first = "".join(rng.choices(PARTS, k=3))
            person = [phone, f"{10000 + h % 70}", float(rng.randrange(20, 80)), rng.choice("mf"), rng.choice(["white", "black"]), None]
            keys = [f"{h}.{p}@a.test", f"x{rng.randrange(10**6)}.{h}.{p}@b.test"][: 1 + (rng.random() < 0.8)]
            if len(keys) == 2:
                same.add(tuple(sorted(keys)))
            for key in keys:
                name = rng.choice([f"{first} {last}", f" {first.upper()}  van {last}", f"{first} {last}-{rng.choice(PARTS)}"])
                known = person if rng.random() < 0.8 else [None] * 6
                rows.append((key, name, *known))
                rows.append((key, first if rng.random() < 0.2 else name, *known))
    return rows, same


def test_people_are_found_behind_their_addresses(spark):
    rows, same = made_up_people(random.Random(1), 300)
    rows += [(None, "No Key", *[None] * 6), ("only@a.test", None, *[None] * 6)]
    found = match_people(spark.createDataFrame(rows, PERSON).repartition(4), stager(spark, "people")).collect()
    assert len(found) == len({r[0] for r in rows} - {None})
    people: dict[str, list[str]] = {}
    for r in found:
        people.setdefault(r["person"], []).append(r["key"])
    assert all(person == min(keys) for person, keys in people.items())
    pairs = {(a, b) for keys in people.values() for a in keys for b in keys if a < b}
    assert len(pairs & same) >= 0.9 * len(same) and len(pairs & same) >= 0.95 * len(pairs)


def test_no_people(spark):
    assert match_people(spark.createDataFrame([], PERSON), stager(spark, "people")).collect() == []


def test_learned_weights_tell_the_classes_apart():
    """Three comparisons agree in 95 % of pairs of one person and in 10 % of others; half of one is missing."""
    rng = np.random.default_rng(2)
    same = rng.random(20_000) < 0.3
    levels = (rng.random((20_000, 4)) < np.where(same, 0.95, 0.1)[:, None]).astype(int)
    levels[rng.random(20_000) < 0.5, 3] = -1
    patterns, inverse, counts = np.unique(levels, axis=0, return_inverse=True, return_counts=True)
    probability = match_probabilities(patterns, counts.astype(float))[inverse]
    assert ((probability > 0.5) == same).mean() > 0.97
    assert abs(probability.mean() - 0.3) < 0.02


def apart(a: str, b: str) -> bool:
    """One insertion, removal, replacement or swap of neighbours, by trying them all."""
    if a == b:
        return False
    edits = {b[:i] + b[i + 1 :] for i in range(len(b))} | {b[:i] + b[i + 1 : i + 2] + b[i : i + 1] + b[i + 2 :] for i in range(len(b) - 1)}
    return a in edits or b in {a[:i] + a[i + 1 :] for i in range(len(a))} or (
        len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def test_names_merge_like_comparing_all_of_them(spark):
    rng = random.Random(3)
    names = []
    for _ in range(25):
        name = "".join(rng.choices("abcé ", k=rng.randrange(1, 7)))
        for _ in range(6):
            names += [name] * rng.randrange(1, 9)
            i = rng.randrange(len(name))
            name = rng.choice([name[:i] + name[i + 1 :], name[:i] + "b" + name[i:], name[:i] + name[i + 1 : i + 2] + name[i : i + 1] + name[i + 2 :]]) or "a"
    key = lambda name: " ".join(name.lower().split())
    stored = [names[0].upper() + "  ", names[40], "Nobody Names This", None]
    found = merge_mentioned_organizations(
        spark.createDataFrame([(key(n) or None,) for n in names], "name_key string"), spark.createDataFrame([(n,) for n in stored], "org_name string"))
    mentions, known = Counter(key(n) for n in names if key(n)), {key(n) for n in stored if n and key(n)}
    all_names = set(mentions) | known
    rank = lambda n: (n not in known, -mentions[n], n)

    def merged(name: str) -> str:
        best = name if name in known else min([name, *(n for n in all_names if apart(name, n))], key=rank)
        return name if best == name else merged(best)

    assert {tuple(r) for r in found.collect()} == {(n, mentions[n], merged(n)) for n in all_names}
    near = near_names(spark.createDataFrame([(n,) for n in all_names], "name string")).collect()
    assert Counter((r["name"], r["near"]) for r in near) == Counter((a, b) for a in all_names for b in all_names if apart(a, b))
