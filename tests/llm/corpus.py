"""Small made-up documents: prose, junk and rude remarks, with the odd row."""

import random

RUDE = ["dolt", "twerp", "nitwit"]


def prose(draw, words=80, extra=()):
    text = []
    for i in range(words):
        word = "".join(draw.choices("abdeilmnorst", k=draw.randint(2, 8)))
        text.append(word + ("." if i % 11 == 10 else ""))
    for word in extra:
        text.insert(draw.randint(0, len(text)), word)
    return " ".join(text)


def junk(draw):
    return " ".join(word + "###" for word in prose(draw, 60).split())


# Null and empty texts, white space, no id, a repeated id, one very long text.
ODD = [(9001, None), (9002, ""), (9003, " \n\t"), (None, "no id here at all"), (9004, "again"),
       (9004, "again"), (9005, "long " * 30_000)]
