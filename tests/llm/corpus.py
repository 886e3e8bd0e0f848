"""Small corpora made up for the tests: nonsense words, with the odd rows that real tables have."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, spans string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, partitions=3):
    """Documents with ids from 0, and columns whose names operators use themselves."""
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "own", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def odd_texts(seed=1):
    """Copies, near copies, a shared passage, nulls, empty and white texts, and a long one."""
    rng = random.Random(seed)
    base, passage = words(rng, 80), words(rng, 20)
    texts = [None, "", " \n\t", "one", "one", "Two  words", base, base, base.upper(), base + " more", words(rng, 30_000, 5_000)]
    texts += [f"{words(rng, 30)} {passage}\n{words(rng, rng.randrange(1, 40))}" for _ in range(12)]
    texts += [base.replace("w1", "W1", 1), " ".join(base.split()[:-1]), passage, passage + " é ñ“x”"]
    return texts
