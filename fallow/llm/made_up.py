"""Generate synthetic filler text for the built-in training examples."""

from random import Random

# Common stop words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to in a is that it for on with as was at by this are or be from all not
    der die und ist von mit le la les et un de el que en y con
""".split()


def generate_word(rng: Random) -> str:
    """Generate a pronounceable pseudoword."""
    num_syllables = rng.choices(range(1, 8), [4, 6, 6, 4, 2, 1, 1])[0]
    return "".join(
        rng.choice("bdfghklmnprstvz") + rng.choice("aeiou")
        for _ in range(num_syllables)
    )


def generate_prose(rng: Random, num_words: int) -> list[str]:
    """Generate a mix of pseudowords and function words that resembles natural text."""
    return [
        rng.choice(FUNCTION_WORDS) if rng.random() < 0.35 else generate_word(rng)
        for _ in range(num_words)
    ]
