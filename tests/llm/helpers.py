"""Small document tables that the tests of this folder share."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row_key string, places int, score double"
#: Made-up texts with unusual content: nothing at all, one word, blanks only, marks of other tools, combined characters.
ODD_TEXTS = [None, "", " \n\t ", "word", "<|endoftext|> a<|startoftext|>b", "a  b\n\n c d e", "éá ΑΣ İß 漢字 🙂🙂 ١٢٣",
             "it's we'll I'M don't", "x" * 700 + "9" * 300, "\x1c\x85  q", "a\\b</turn>\\", "1.2.3.4.5.6.7.8 a@b.co_x@c.de",
             "1.2.3." + "0" * 5000 + "1"]


def table(spark, texts, start=0):
    """Documents with the given texts and columns whose names an operator might use itself."""
    rows = [(start + n, t, None if n % 5 == 0 else "en", f"s{n % 2}", len(t or ""), "mine", n, 0.5) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng: random.Random, words: int) -> str:
    """Random made-up sentences."""
    out = []
    while len(out) < words:
        own = ["".join(rng.choice(["ta", "re", "mi", "so", "lu", "ken", "dar"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(6, 12))]
        out += [own[0].capitalize(), *own[1:-1], own[-1] + rng.choice([".", ".\n"])]
    return " ".join(out[:words]).replace("\n ", "\n")
