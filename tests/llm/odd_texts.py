"""Made-up documents with odd rows, shared by the tests of the corpus operators."""

import random


def make_documents(n=120, seed=5):
    """Rows of (doc_id, text, lang, source): copies, near copies, repeated lines, nulls, empty
    and long texts. All texts are made up for the tests."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice(["ta", "re", "on", "é", "mi", "ß", "su", "lo"]) for _ in range(rng.randint(1, 4)))
                  for _ in range(400)]
    sentence = lambda k: " ".join(rng.choice(vocabulary) for _ in range(k))
    texts = [None, "", " \n\t ", "one", "one two three", "a  b c d", "x " * 400, sentence(6000)]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.5 or len(texts) < 20:
            texts.append(sentence(rng.randint(3, 200)) + "\n" + sentence(8))
        elif kind < 0.65:
            texts.append(rng.choice(texts))
        elif kind < 0.85:
            words = (rng.choice(texts) or "").split(" ")
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
            texts.append(" ".join(words))
        else:
            texts.append(sentence(30) + " " + (rng.choice(texts) or "")[:300] + " " + sentence(20))
    return [(i, t, rng.choice(["en", "de", "xx", None]), rng.choice(["s1", "s1", "s2", None])) for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string, source string"
