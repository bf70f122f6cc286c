"""Made-up documents for the corpus tests, with awkward rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, component long"  # the last column clashes with names used inside


def documents(n: int = 60, seed: int = 1) -> list[tuple]:
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefgh", k=r.randint(1, 7))) for _ in range(400)]
    rows = []
    for k in range(n):
        kind = r.random()
        if rows and kind < 0.2:
            text = r.choice(rows)[1]
        elif rows and kind < 0.5:
            part = (r.choice(rows)[1] or "").split(" ")
            for _ in range(r.randint(0, 3)):
                part[r.randrange(len(part))] = r.choice(words)
            text = " ".join(part)
        else:
            text = " ".join(r.choices(words, k=r.randint(1, 120)))
        rows.append((k * 3, text, k))
    odd = [None, "", " \t\n", "one", "two  words", "thonin " * 80, "x thonin " + "thonin " * 60, "Ünï çödé " * 20,
           "ünï " * 200, "a" * 5000, rows[0][1].upper(), rows[3][1] + " \n", "é" * 49 + "e", "é" * 60]
    rows += [(10_000 + k, t, None) for k, t in enumerate(odd)]
    rows += [rows[5], (None, rows[1][1], 1), (None, "only without an id " * 5, 2)]
    r.shuffle(rows)
    return rows
