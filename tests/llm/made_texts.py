"""Invented texts for the tests."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n_words, vocabulary=400):
    made = random.Random(seed)
    return " ".join(f"w{made.randrange(vocabulary)}" for _ in range(n_words))


def changed(text, places):
    """``text`` with the words at ``places`` exchanged."""
    words = text.split()
    for place in places:
        words[place] = "other" + str(place)
    return " ".join(words)
