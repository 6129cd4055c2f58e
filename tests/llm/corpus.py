"""Made-up documents for the tests: copies, near copies, shared lines and passages, and odd rows."""

import random
import re

WHITE_SPACE = r"\x20\x09-\x0D"
SCHEMA = "doc_id long, text string, source string, n_lines string, `extra col` int"


def words_of(text):
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def rows(seed=1, n=60):
    rnd = random.Random(seed)
    syllables = ["an", "the", "or", "üb", "ri", "ç", "st", "on", "É"]
    vocabulary = ["".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(300)]

    def prose(k):
        return " ".join(rnd.choices(vocabulary, k=k))

    notice = "  This NOTICE stands in many documents and is long enough\t"
    passage = prose(70)
    out = []
    for i in range(n):
        kind = i % 6
        text = "\n".join(prose(rnd.randint(3, 60)) for _ in range(rnd.randint(1, 5)))
        if kind == 1:
            text += "\n" + (notice if i % 4 else notice.upper()) + "\n" + prose(5)
        elif kind == 2:
            text = prose(10) + " " + passage + "\u00a0" + prose(10)
        elif kind == 3 and out:
            text = out[-3][1] or ""
        elif kind == 4 and out:
            words = (out[0][1] or "").split(" ")
            words[rnd.randrange(len(words))] = "changed"
            text = " ".join(words)
        out.append([i * 3 + 1, text, f"s{i % 3}", "clash", i])
    odd = [
        None, "", " \t\n\x0b", "\n\n\n", "x", "a b", "a b", "same same same " * 400, "lone | $$ ## <|endoftext|> <|ENDOFTEXT|>",
        "\x85not\x1cspace\u2003here don't. It's 12,5 e\u0301te\u0301!", "word " * 49, "w" * 5000, prose(6000),
    ]
    out += [[1000 + i, t, None if i % 2 else "s9", None, None] for i, t in enumerate(odd)]
    return [tuple(r) for r in out]


def documents(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA).repartition(3)
