"""Generate weakly labelled training examples for the PII tagger from unannotated corpora.

Corpus passages provide the background text. Synthetic mentions are inserted with a context cue and often
repeated without one, along with hard negatives that resemble PII. These texts are only used for training.
"""

import random
from collections.abc import Sequence
from string import ascii_letters, digits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, pmod, size, split

from wattlake.llm.pii_patterns import Span
from wattlake.llm.sampling import bounded_sample

Example = tuple[str, Sequence[Span]]

# Context phrases and value templates for each kind of PII. In a value template, # is a digit,
# % a hexadecimal digit, * any letter or digit, ~ a word and ^ a capitalized word.
_CONTEXT_TEMPLATES = {
    "email": ("{}", "write to {}", "email: {}", "<{}>"),
    "ip": ("{}", "host {}", "IP: {}"),
    "card": ("{}", "card {}", "card number: {}", "Visa {}"),
    "phone": ("{}", "call {}", "phone: {}", "Tel. {}", "fax {}", "mobile: {}"),
    "name": (
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Dear {},",
            "my name is {}",
            "Name: {}",
        ),
        *(
            "signed by {}",
            "Regards, {}",
            "Herr {}",
            "Frau {}",
            "Monsieur {}",
            "Madame {}",
            "señor {}",
            "señora {}",
        ),
    ),
    "secret": (
        'token = "{}"',
        "token: {}",
        "password: {}",
        'password = "{}"',
        "api_key={}",
        "secret: {}",
        "Bearer {}",
    ),
}
_PII_TEMPLATES = {
    "email": ("~@~.org", "~.~@~.com", "~##@~.~.net"),
    "ip": ("1##.##.#.1##", "##.1##.1##.##"),
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ## #######",
    ),
    "name": ("^", "^ ^"),
    "secret": ("%" * 32, "%" * 40, "*" * 11 + "#", "*" * 23 + "#"),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "version #.#",
        "v#.#.#",
        "in 19##",
        "20##-0#-1#",
        "##.0#.20##",
        "#,###.##",
        "##:##",
        "#",
        "##",
        "###",
        "(##)",
    ),
    *(
        "page ###-###",
        "order ########",
        "#.#.",
        "#" * 13,
        "commit " + "%" * 40,
        "checksum " + "%" * 32,
        "^#",
    ),
    *(
        "in ^",
        "from ^ ^",
        "by ^",
        "it is ^",
        "^: ^",
        "the token ~",
        "a password ~",
        "dear ~",
        "Dear ~",
        "dear. ^",
    ),
    *("~~", "~~~~", "~~~~~~~~", "~.~/~/~", "~_~_~", "~-~"),
)
_TITLE_CASE_TEMPLATES = ("^", "^", "^", "^ ^", "^ ^ ^", "^. ^", "^. ^. ^")

_PASSAGE_WORDS = 30
_FILLER_WORDS = "the of and to in is that for with as was on".split()


def generate_weak_examples(
    docs: DataFrame, n_examples: int = 1200, seed: int = 0
) -> list[Example]:
    """Generate `n_examples` examples, each based on a passage from a sample of at most that many documents.

    Words containing a digit or an at sign are removed from the passages because their labels are unknown.
    """
    words = split(coalesce("text", lit("")), " ")
    passage_start = 1 + pmod(
        F.hash("doc_id"), greatest(size(words) - _PASSAGE_WORDS, lit(1))
    )
    passage = F.filter(
        F.slice(words, passage_start, _PASSAGE_WORDS),
        lambda word: word.rlike(r"\A[^0-9@]{1,40}\z"),
    )
    sample = bounded_sample(
        docs.select("doc_id", passage.alias("passage")), n_examples, "doc_id"
    )
    passages = [row["passage"] for row in sample.collect() if row["passage"]] or [
        _FILLER_WORDS
    ]
    rng = random.Random(seed)
    return [
        _generate_example(passages[i % len(passages)], rng) for i in range(n_examples)
    ]


def _generate_example(passage: list[str], rng: random.Random) -> Example:
    def make_standalone_segment(phrase: str, is_pii: bool) -> tuple[str, str, str]:
        phrase = rng.choice((*[phrase] * 5, phrase.upper()))
        punctuation = rng.choice(("", "", "", ",", ".", "!"))
        return ("", phrase, punctuation) if is_pii else (phrase, "", punctuation)

    kind = rng.choice([*_CONTEXT_TEMPLATES, *["name"] * 4])
    mention = _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
    short_form = rng.choice([mention, *mention.split()]) if kind == "name" else mention
    # Each segment is a (prefix, mention, suffix) tuple.
    prefix, suffix = rng.choice(_CONTEXT_TEMPLATES[kind]).split("{}")
    insertions = [
        (prefix, mention, suffix or make_standalone_segment(mention, True)[2])
    ]
    insertions += [
        make_standalone_segment(short_form, True) for _ in range(rng.randrange(4))
    ]
    for hard_negative in (
        _fill_template(rng.choice(templates), rng)
        for templates in (_HARD_NEGATIVE_TEMPLATES, _TITLE_CASE_TEMPLATES)
    ):
        insertions += [
            make_standalone_segment(hard_negative, False)
            for _ in range(rng.randint(1, 3))
        ]
    segments = [(word, "", "") for word in passage]
    for insertion in insertions:
        segments.insert(rng.randint(0, len(segments)), insertion)

    text, spans = "", []
    for prefix, mention, suffix in segments:
        if mention:
            spans.append((kind, len(text + prefix), len(text + prefix + mention)))
        text += f"{prefix}{mention}{suffix} "
    use_uppercase = rng.random() < 0.1 and len(text.upper()) == len(text)
    return text.upper() if use_uppercase else text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        syllables = range(rng.randint(2, 4))
        return "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in syllables)

    alphabets = {"#": digits, "%": digits + "abcdef", "*": digits + ascii_letters}
    word_generators = {"~": generate_word, "^": lambda: generate_word().capitalize()}
    return "".join(
        (
            word_generators[char]()
            if char in word_generators
            else rng.choice(alphabets.get(char, char))
        )
        for char in template
    )
