import random

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: shared passages, copies, long runs, nulls, repeated rows, clashing columns."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé ñ日", k=rng.randint(1, 6))).strip() or "x" for _ in range(300)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [some(n) for n in (20, 49, 50, 51, 80, 200)]
    periodic, same = ["ab", "cd", "ef"] * 60, ["la"] * 130
    rows = []
    for i in range(140):
        words = some(rng.choice([0, 3, 40, 120]))
        for _ in range(rng.randint(0, 3)):
            p = rng.choice([*passages, periodic, same])
            a = rng.randint(0, 8)
            words += p[a : len(p) - rng.randint(0, 8)] + some(rng.randint(0, 30))
        rows.append((i * 3 % 141, "".join(w + rng.choice([" ", " ", "\n", "  ", "\t"]) for w in words)))
    rows += [rows[7], rows[7], (500, None), (501, ""), (502, " \n "), (503, rows[20][1]), (504, rows[20][1]), (None, rows[20][1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.selectExpr("*", "1 as block", "'k' as shard", "2L as key", "'en' as lang")
