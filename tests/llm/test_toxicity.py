"""Letter triples of words of any length."""

from paisaje.llm import toxicity


def test_every_letter_of_a_long_word_counts():
    # Words made up for the test: an insult anywhere in a long run of letters changes its product with the insult.
    vector = toxicity._vector("grobnik")
    plain, planted = "abcdefghij" * 30, "abcdefghij" * 15 + "grobnik" + "abcdefghij" * 15
    low, high = toxicity.products(toxicity.triples([plain, planted]), 2, vector)
    assert high > low + 0.01
    rows = list(toxicity.triples([planted]))
    marked = len(planted) + 2
    assert sum((weights > 0).sum() for _, _, weights in rows) == sum(marked - a - b for a, b in toxicity._GAPS)
