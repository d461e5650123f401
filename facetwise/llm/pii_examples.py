"""Synthetic training examples for the PII model, for corpora without annotated spans.

Synthetic PII values and hard negatives are injected between words of the corpus, with or without a
preceding context keyword. All values are randomly generated.
"""

import math
import random
import string
from collections.abc import Callable, Iterator, Sequence
from ipaddress import IPv6Address
from itertools import cycle, islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.llm import pii_candidates as kinds
from facetwise.llm.batches import to_valid_utf8
from facetwise.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    PASSWORD_WORDS,
    Span,
    find_candidate_spans,
    find_strict_spans,
    iban_remainder,
    passes_luhn,
)
from facetwise.llm.training import sample_by_id
from facetwise.operators.joins import broadcast_or_salted_join
from facetwise.sources.workspace import checkpoint

DEFAULT_EXAMPLES = 10_000
DEFAULT_CONTEXT_DOCUMENTS = 2000

# In a template, & expands to a word and < to a capitalised word. These expand to one character from a set:
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
    "^": string.ascii_letters,
    ">": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits + "+/",
    "$": string.ascii_letters + string.digits + "-_",
    "!": "!#$%&*?^",
}
# Formats that are PII regardless of context.
_UNAMBIGUOUS_FORMATS = {
    kinds.EMAIL: "&@&.com|&.&##@&.&.org|& [at] & [dot] com|&(at)&.de|&.& at & dot net|&[at]&[dot]fr|& @ &.es"
    "|& dot & at & dot com|&(dot)&(at)&(dot)org",
    kinds.IP: "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~|2~~~:~~~:~~~~::~~~~|fe80::~~~~:~~~~:~~~~:~~~~|2~~~:~~~::~",
    kinds.CARD: "4###############|%###############|5### #### #### ####|4###-####-####-####|4###.####.####.####"
    "|%# ## ## ## ## ## ## ##|37## ###### #####|34#############|30## ###### ####",
    kinds.PHONE: "(%##) %##-####|%##-%##-####|%##.%##.####|0% ## ## ## ##|0%.##.##.##.##|0%# #### ####|0%## #######"
    "|0%#/#######|+# (###) ###-####|+%# ## #### ####|+%###########|1-%##-%##-####|1 (%##) %##-####|%## %## ####"
    "|0%### ######|00%# ## #######",
    kinds.NATIONAL_ID: "###-##-####",
    kinds.IBAN: "DE00 #### #### #### #### ##|FR00#######################|GB00 BANK #### #### #### ##"
    "|ES00 #### #### #### #### ####",
    kinds.SECRET: f"sk_live_{'?' * 24}|api-{'?' * 32}|&_{'?' * 36}|{'^' * 32}|{'*' * 40}|{'*' * 42}==|{'$' * 39}"
    f"|AKIA{'>' * 16}|&-############-{'?' * 24}|eyJ{'$' * 33}.eyJ{'$' * 40}.{'$' * 43}|{'?' * 26}==|{'?' * 23}=",
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_FORMATS = {
    kinds.PHONE: "%#########|%##-####|%## ### ###",
    kinds.NATIONAL_ID: "#########|### ## ####|###.##.####",
    kinds.SECRET: f"{'~' * 32}|{'~' * 40}|{'~' * 64}|{'?' * 28}|{'^' * 22}",
}
# Formats that are secrets only when used as a password.
_PASSWORD_FORMATS = "&|&#|&###|<####|<<##!|&!&#|????????|????!???!??|&-&-&|&_&##"
_PASSPHRASE_FORMATS = "& &|& & &|< & & & ##"
# Code expressions that look up a password without containing it.
_LOOKUP_FORMATS = "os.&[|&.&[&]|&.&_&()|&_&()|&.&(|{{&_&}}"
_NON_PII_FORMATS = (
    "20##-0%-1#|1#.0%.19##|0%/2#/20##|20##-0%-2# 1#:3#:4#|19##-20##|19## 19## 20##|#.##.####|1#.#.#####.###"
    "|% ### ###|%#.###.###|%####.##|%#.######|978-#-###-#####-#|978##########|%######|%#######|17###########"
    "|################|#### #### #### ####|## ### # #### ## ###|### ## #### ### #|% ## ## ## ## ## ## ##|#####-####"
    "|1#:3#:5#|~~:~~:~~:~~:~~:~~|~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~|& at &.com 20##|&@#.##.#|&-&-&-&-20##"
    "|&_&_&_v#_final|AB## #### #### ####|XY##############|1# ## ## ## ##|%# ## ## ## ##|%# ## ## ##"
    "|0# 1# 2# 3# 4# 4#|&&&&&|<&&&&|&<<<<|<<<<<|&_&_&_&|/&/&/&/&|https://&.com/&/&-&/&|&/<</&_&#.&|&&.&&.<<"
)
# Weighted so that about 40% of the letters in a generated word are vowels.
_WORD_LETTERS = string.ascii_lowercase + "aeiou" * 2
_JOINER_FORMATS = ' |: | is | number |=| = "|": "| &: | & &: | & is '
_CONTEXT_CHARS = 200


class Example(NamedTuple):
    """A line of text labelled with all of its PII spans."""

    line: str
    spans: list[Span]


def generate_synthetic_examples(
    docs: DataFrame,
    count: int = DEFAULT_EXAMPLES,
    context_documents: int = DEFAULT_CONTEXT_DOCUMENTS,
    seed: int = 0,
) -> list[Example]:
    """Generate ``count`` examples, each using its own excerpt from one of ``context_documents`` sampled documents."""
    sampled_ids_df = checkpoint(sample_by_id(docs.select("doc_id"), context_documents))
    excerpt_index = F.explode(
        F.sequence(F.lit(1), F.lit(math.ceil(count / max(sampled_ids_df.count(), 1))))
    ).alias("place")
    start = (
        F.pmod(
            F.hash("doc_id", "place"),
            F.greatest(F.length("text") - _CONTEXT_CHARS, F.lit(0)) + 1,
        )
        + 1
    )
    # Strip tokens containing a digit or @, since any real PII in the excerpt would be unlabelled.
    excerpt = F.regexp_replace(
        F.substring(to_valid_utf8("text"), start, _CONTEXT_CHARS), r"\S*[0-9@]\S*", ""
    )
    texts_df = broadcast_or_salted_join(
        docs.select("doc_id", "text"), sampled_ids_df, ["doc_id"], "left_semi"
    )
    excerpts = texts_df.select("*", excerpt_index).select(
        "doc_id", "place", excerpt.alias("excerpt")
    )
    excerpts = excerpts.groupBy("doc_id", "place").agg(F.min("excerpt")).collect()
    return list(
        inject_synthetic_values([text for *_, text in sorted(excerpts)], count, seed)
    )


def inject_synthetic_values(
    contexts: Sequence[str], count: int, seed: int
) -> Iterator[Example]:
    """Yield ``count`` examples, each with one or two synthetic values inserted between the words of a context."""
    rng = random.Random(seed)
    for context in islice(cycle(contexts or [""]), count):
        words = _extract_non_candidate_words(context)
        insert_pos = rng.randint(0, len(words))
        line = " ".join(words[max(0, insert_pos - rng.randint(0, 8)) : insert_pos])
        spans = []
        for _ in range(rng.choice((1, 1, 1, 2))):
            kind, prefix, value = _generate_random_value(rng)
            line = f"{line} {prefix}".lstrip()
            if kind is not None:
                spans.append(Span(kind, len(line), len(line) + len(value)))
            line += value + _generate_suffix(rng, prefix)
        yield Example(
            " ".join([line, *words[insert_pos : insert_pos + rng.randint(0, 3)]]), spans
        )


def _extract_non_candidate_words(context: str) -> list[str]:
    """Return the words of a context without its candidate spans, which would otherwise be labelled as negatives."""
    chars = list(" ".join(context.split()))
    for _, start, end in find_candidate_spans("".join(chars)):
        chars[start:end] = " " * (end - start)
    return "".join(chars).split()


def _generate_random_value(rng: random.Random) -> tuple[int | None, str, str]:
    """Return a random ``(kind, prefix, value)``, where ``kind`` is None for a non-PII value."""

    def generate_prefix(keywords: str, probability: float) -> str:
        return (
            rng.choice(keywords.split()) + _fill_random_template(rng, _JOINER_FORMATS)
            if rng.random() < probability
            else ""
        )

    draw = rng.random()
    if draw < 0.1:
        return _generate_password_example(rng)
    if draw < 0.44:
        kind = rng.choice(
            [
                kind
                for kind, templates in _UNAMBIGUOUS_FORMATS.items()
                for _ in templates.split("|")
            ]
        )
        return (
            kind,
            generate_prefix(CONTEXT_KEYWORDS[kind], 0.4),
            _POSTPROCESSORS.get(kind, str)(
                _fill_random_template(rng, _UNAMBIGUOUS_FORMATS[kind])
            ),
        )
    if draw < 0.74:
        # Resample values that happen to pass a strict check, as they are not valid negatives.
        while find_strict_spans(value := _fill_random_template(rng, _NON_PII_FORMATS)):
            continue
        return None, generate_prefix(NON_PII_KEYWORDS, 0.4), value
    kind = rng.choice(list(_AMBIGUOUS_FORMATS))
    value = rng.choice((str, str, str.upper))(
        _fill_random_template(rng, _AMBIGUOUS_FORMATS[kind])
    )
    return (
        (kind, generate_prefix(CONTEXT_KEYWORDS[kind], 1), value)
        if draw < 0.87
        else (None, generate_prefix(NON_PII_KEYWORDS, 0.5), value)
    )


def _generate_password_example(rng: random.Random) -> tuple[int | None, str, str]:
    """Return ``(kind, prefix, value)`` for a password in prose, config, a command or a URL, or for a hard negative."""
    keyword = rng.choice(PASSWORD_WORDS.split())
    value = _fill_random_template(rng, _PASSWORD_FORMATS)
    quoted_prefix = keyword + rng.choice((' = "', '": "', " = '", ": '"))
    example_weights = {
        (None, f"{keyword} is ", _fill_random_template(rng, "&")): 2,
        (
            None,
            keyword + rng.choice((" = ", "=", ": ")),
            _fill_random_template(rng, _LOOKUP_FORMATS),
        ): 1,
        (
            kinds.SECRET,
            keyword
            + _fill_random_template(rng, ": |=" if value.isalpha() else ": |=| is | "),
            value,
        ): 4,
        (kinds.SECRET, quoted_prefix, value): 1,
        (
            kinds.SECRET,
            quoted_prefix,
            _fill_random_template(rng, _PASSPHRASE_FORMATS),
        ): 1,
        (kinds.SECRET, f"--{keyword} ", value): 1,
        (kinds.SECRET, f"<{keyword}>", value): 1,
        (kinds.SECRET, _fill_random_template(rng, "&://&:|&://:"), value): 1,
    }
    return rng.choices(list(example_weights), list(example_weights.values()))[0]


def _generate_suffix(rng: random.Random, prefix: str) -> str:
    """Return the suffix matching ``prefix``: a closing quote or tag, the rest of a URL, or optional punctuation."""
    if prefix.endswith(('"', "'")):
        return prefix[-1]
    if prefix.endswith(">"):
        return prefix.replace("<", "</")
    return _fill_random_template(rng, "@&|@&:%###/&" if "://" in prefix else "|||.|,|;")


def _fill_random_template(rng: random.Random, templates: str) -> str:
    def expand_placeholder(char: str) -> str:
        if char in "&<":
            word = "".join(rng.choices(_WORD_LETTERS, k=rng.randint(2, 10)))
            return word if char == "&" else word.capitalize()
        return rng.choice(_PLACEHOLDERS.get(char, char))

    return "".join(map(expand_placeholder, rng.choice(templates.split("|"))))


def _with_luhn_check_digit(card: str) -> str:
    payload = "".join(filter(str.isdigit, card[:-1]))
    return card[:-1] + next(
        digit for digit in string.digits if passes_luhn(payload + digit)
    )


_POSTPROCESSORS: dict[int, Callable[[str], str]] = {
    kinds.IP: lambda address: str(IPv6Address(address)),
    kinds.CARD: _with_luhn_check_digit,
    kinds.IBAN: lambda iban: f"{iban[:2]}{98 - iban_remainder(iban):02}{iban[4:]}",
}
