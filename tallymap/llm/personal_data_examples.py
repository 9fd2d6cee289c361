"""Synthetic labelled training data for the built-in PII tagger.

Templates are filled with random values and surrounded by random filler words. No name or number
is meant to be real. Since the surrounding words are mostly out of vocabulary, the tagger learns
to rely on token shapes and context cues, and not to tag ordinary text in any language.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tallymap.session import create_small_dataframe

N_EXAMPLES = 2_000
SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Value formats: # is a digit, % a number up to 255, ~ a word and ^ a capitalised word.
FORMATS = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~_~##@~.~.net",
        "~.##@~#.~.com",
        "~ [at] ~ [dot] com",
    ),
    "ip": ("%.%.%.%",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "+## ## #### ####",
    ),
    "national_id": ("###-##-####",),
    "birth_date": ("##/##/####", "####-##-##", "##.##.####", "#/#/####"),
    "person": ("^ ^", "^ ^", "^ ^-^"),
    "address": (
        "% ^ Street",
        "% ^ Avenue",
        "#### ^ Road",
        "% ^ ^ Lane",
        "% ^ Boulevard",
    ),
}
# Templates that contain PII. Each placeholder in braces names a PII kind.
PII_TEMPLATES = (
    "{email}",
    "write to {email}",
    "Email: {email}",
    "From: {person} <{email}>",
    "{ip}",
    "connected from {ip}",
    "{card}",
    "card number {card}",
    "{phone}",
    "call {phone}",
    "Phone: {phone}",
    "{national_id}",
    "SSN: {national_id}",
    "was born on {birth_date}",
    "Date of birth: {birth_date}",
    "DOB {birth_date}",
    "Mr. {person}",
    "Mrs. {person}",
    "Ms. {person}",
    "Dr. {person}",
    "Dear {person}",
    "my name is {person}",
    "Name: {person}",
    "signed by {person}",
    "{address}",
    "lives at {address}",
    "Address: {address}",
)
# Hard negatives: templates that resemble those above, or share their words, but contain no PII.
NEGATIVE_TEMPLATES = (
    "^ ^",
    "^ ^ ^",
    " ".join("^" * 8),
    " ".join("^" * 30),
    " ".join("%" * 20),
    "the ^ ^",
    "is ^ ^",
    "by ^ ^",
    "at ^ ^",
    "from ^ ^",
    "^. ^ ^",
    "^: ^ ^",
    "^ ^-^",
    "% ^ ~",
    "version #.#",
    "^ #.##.#",
    "on ####-##-##",
    "was ~ on ##/##/####",
    "Date: ##.##.####",
    "at ##:##",
    "####-####",
    "pages ###-###",
    "(####)",
    "$#,###.##",
    "number ########",
    "###-#-##-######-#",
    "www.~.com",
    "@~",
    "~=~##~#",
    "the name of the street",
    "% % %",
)
COMMON_WORDS = "a and at by from in is it my of on the this to was with".split()


def generate_labelled_examples(
    spark: SparkSession, n_rows: int = N_EXAMPLES, seed: int = 0
) -> DataFrame:
    """A table of ``text`` and its ``spans`` of personal data, the same for the same seed."""
    rng = random.Random(seed)
    return create_small_dataframe(
        spark, (_generate_example(rng) for _ in range(n_rows)), SCHEMA
    )


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for template in rng.sample(
        [rng.choice(PII_TEMPLATES), rng.choice(NEGATIVE_TEMPLATES * 3 + PII_TEMPLATES)],
        2,
    ):
        text += _random_filler(rng)
        for i, part in enumerate(re.split(r"[{}]", template)):
            start = len(text)
            text += _fill_template(rng.choice(FORMATS[part]) if i % 2 else part, rng)
            if i % 2:
                spans.append((part, start, len(text)))
        text += _random_separator(rng)
    return (text + _random_filler(rng)).rstrip(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if match[0] in "#%":
            return str(rng.randrange(10 if match[0] == "#" else 256))
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return word.capitalize() if match[0] == "^" else word

    return re.sub("[#%~^]", replace_placeholder, template)


def _random_filler(rng: random.Random) -> str:
    """Generate up to five filler words with random casing and punctuation."""
    words = []
    for _ in range(rng.randrange(6)):
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 8)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.3 else random_word
        (apply_case,) = rng.choices([str.lower, str.capitalize, str.upper], [14, 5, 1])
        words.append(apply_case(word) + _random_separator(rng))
    return "".join(words)


def _random_separator(rng: random.Random) -> str:
    symbols = rng.choice("!#$%&*;?") * rng.randint(1, 3)
    return rng.choices([" ", ", ", ". ", f"{symbols} ", " | "], [24, 3, 4, 2, 1])[0]
