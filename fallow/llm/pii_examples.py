"""A small synthetic training set for the PII tagger, for teams without labelled data of their own.

All values are randomly generated from the formats below. Placeholders: `#` is a digit, `%` a hex digit, `*` a
letter or digit, `^` an upper-case letter, `&` an upper-case letter or digit, `~` a word and `$` a capitalised word.
"""

from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fallow.llm import made_up
from fallow.llm.tagger import CUE_WORDS

# Each entry is (PII kind, context prefixes, value formats). A kind of None marks hard negatives.
PII_TEMPLATES = (
    (
        "email",
        ("", "", "email", "Email:"),
        ("~@~.com", "~.~@~.org", "~.##@~#.~.com", "$_~##@~-~.co.uk"),
    ),
    (
        "email",
        ("", "email"),
        ("~ [at] ~ [dot] com", "~ (at) ~ (dot) org", "~.~ at ~ dot net", "~[at]~.com"),
    ),
    (
        "ip",
        ("", "", "IP"),
        (
            "1##.##.#.1##",
            "##.1##.1##.##",
            "1##.1##.##.#",
            "#.#.#.#",
            "%%%%:%%%::%%%%:%%",
        ),
    ),
    ("ip", ("", "IP"), (":".join(["%%%%"] * 8),)),
    (
        "card",
        ("", "card"),
        (
            "#" * 16,
            "#" * 15,
            "#### #### #### ####",
            "####-####-####-####",
            "####.####.####.####",
        ),
    ),
    (
        "phone",
        ("", "", "call", "Tel:"),
        ("+# (###) ###-####", "(###) ###-####", "###-###-####", "###.###.####"),
    ),
    ("phone", ("", "phone"), ("+## ### #######", "+###########", "+## # ## ## ## ##")),
    (
        "phone",
        ("call", "Tel.", "Phone:", "fax", "mobile"),
        ("###-####", "0### #######", "##########", "0## #### ####"),
    ),
    ("national_id", ("", "SSN", "SSN:", "social security number"), ("###-##-####",)),
    (
        "iban",
        ("", "IBAN", "IBAN:"),
        ("^^" + "#" * 20, "^^##^^^^" + "#" * 14, "^^## #### #### #### #### ##"),
    ),
    (
        "name",
        ("Mr.", "Mrs.", "Ms", "Dr.", "Prof.", "Herr", "Frau", "Mme", "Sra.", "Dear"),
        ("$", "$ $", "$ $-$"),
    ),
    ("name", ("Mr.", "Mrs.", "Ms.", "Dr.", "Dr", "Prof."), ("$ $", "$ $", "$ $ $")),
    ("name", ("my name is", "Name:", "Regards,"), ("$ $", "$ $-$")),
    (
        "secret",
        ("token =", "api key:", "secret =", "Bearer"),
        ("%" * 40, "%" * 32, "*" * 24, "~_" + "*" * 36),
    ),
    ("secret", ("password:", "password ="), ("$##~", "~####", "*#*#*#*#*#*#")),
    (
        "secret",
        ("",),
        (
            "password=" + "%" * 16,
            "secret=" + "%" * 20,
            "api_key=" + "*" * 24,
            "^^^^" + "&" * 16,
        ),
    ),
    (None, ("", "version", "Version"), ("#", "#.#", "#.##.#", "v#.#")),
    (
        None,
        ("", "order", "ISBN"),
        ("##", "####", "######", "###-#-##-######-#", "^^-#####", "#,###.##", "(####)"),
    ),
    (
        None,
        ("", "at"),
        (
            "####-##-##",
            "##.##.####",
            "##/##/####",
            "##:##",
            "##:##:##",
            "####-####",
            "### ###",
        ),
    ),
    (None, ("commit", "checksum:", "", "id ="), ("%" * 40, "%" * 32, "%" * 7)),
    (
        None,
        ("", "at", "is"),
        (
            "$ $",
            "$ $ $",
            "https://~.com/~",
            "~.~",
            "@~",
            "~_~(~)",
            "~ = ~",
            "^^ ^^-^^ #.#",
        ),
    ),
    (
        None,
        tuple(f"{word.capitalize()}." for word in made_up.FUNCTION_WORDS),
        ("$", "$ ~", "$. $", "^. $"),
    ),
    (None, ("At.", "at.", "At", "Dot.", "Key.", "Call."), ("$", "$ ~", "$. $", "$ $")),
)

_ALPHABETS = {
    "#": digits,
    "%": digits + "abcdef",
    "*": ascii_letters + digits,
    "^": ascii_uppercase,
    "&": ascii_uppercase + digits,
}


def generate_labelled_examples(
    spark: SparkSession, count: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of synthetic `text` with labelled `spans` (`kind`, `start`, `end`)."""
    rng = Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(count)])
    )


def _generate_example(rng: Random) -> dict:
    """Generate an example with one noise style and two values, often of the same kind to mimic a list."""
    noise = rng.choices(
        ["", "!!", "###", "$$$", "%%%", "&&&", "***", " |"], [20, 1, 1, 1, 1, 1, 1, 2]
    )[0]
    text, spans = "", []
    first_template = rng.choice(PII_TEMPLATES)
    second_template = rng.choice(
        [template for template in PII_TEMPLATES if template[0] == first_template[0]]
        if rng.random() < 0.5
        else PII_TEMPLATES
    )
    for kind, prefixes, formats in (first_template, second_template):
        value = "".join(
            _fill_placeholder(symbol, rng) for symbol in rng.choice(formats)
        )
        quote = '"' if rng.random() < (0.5 if kind == "secret" else 0.05) else ""
        text = " ".join(
            [
                text,
                *_generate_filler_words(text, rng, noise),
                *rng.choice(prefixes).split(),
                quote,
            ]
        )
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + quote + (noise or rng.choice(["", "", ",", "."]))
    text = " ".join([text, *_generate_filler_words(text, rng, noise)])
    use_uppercase = rng.random() < 0.08 and all(
        span["kind"] != "name" for span in spans
    )
    return {"text": text.upper() if use_uppercase else text, "spans": spans}


def _fill_placeholder(symbol: str, rng: Random) -> str:
    if symbol in "~$":
        return (
            made_up.generate_word(rng).capitalize()
            if symbol == "$"
            else made_up.generate_word(rng)
        )
    return rng.choice(_ALPHABETS.get(symbol, symbol))


def _generate_filler_words(preceding_text: str, rng: Random, noise: str) -> list[str]:
    """Generate filler with capitalisation, punctuation, repeated words and occasional cue words not followed by PII."""
    words = []
    is_sentence_start = not preceding_text or preceding_text.endswith(".")
    full_stop_weight = rng.choice([3, 3, 30])
    for word in made_up.generate_prose(rng, rng.choice([0, 1, 1, 2, 3, 5, 8])):
        if rng.random() < 0.12:
            words += [rng.choice([*CUE_WORDS, *["at"] * 20])] * rng.choice([1, 1, 1, 6])
        if is_compound := rng.random() < 0.08:
            word += rng.choice(
                [".", made_up.generate_word(rng)]
            ) + made_up.generate_word(rng)
        punctuation = rng.choices(
            ["", ",", ":", "?", "."], [30, 3, 1, 1, full_stop_weight]
        )[0]
        # Long runs of repeated words are needed to train the tagger not to enter and stay in a false-positive span.
        repeats = rng.choices([1, 6, 60], [20 if is_compound else 120, 2, 1])[0]
        words += [
            (word.capitalize() if is_sentence_start else word) + punctuation + noise
        ] * repeats
        is_sentence_start = punctuation in (".", "?")
        if rng.random() < 0.08:
            words[-1], is_sentence_start = words[-1] + "\n", True
    return words
