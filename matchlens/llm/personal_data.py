"""Finding and masking personal data by expansion from anchors.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, plus
signs, digits, URL schemes and words that announce an account.  A small
parser expands each anchor to the whole item and validates it, so work is
linear in the text even where a plain search would start again and again.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.llm.texts import small_batches, text_udf

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9]+")
DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/:@]+:[^\s/@]+@[^\s/:@]+")
ACCOUNT = re.compile(r"(?: (?i:no|number|nr)\.?)?[ :=#]{1,3}([A-Z0-9](?:[ -]?[A-Z0-9]){6,33})(?![A-Za-z0-9])")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

ACCOUNT_CUES = ["iban", "account", "passport", "social security"]
KINDS = ["email", "ip", "card", "phone", "login", "account"]

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    automaton.add_word("@", "@")
    automaton.add_word("+", "+")
    automaton.add_word("://", "://")
    for cue in ACCOUNT_CUES:
        automaton.add_word(cue, "account")
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, in the order of KINDS and then of start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    # Where the next item of a kind may start.
    email = ip = chain = account = 0
    # Bytes lower-case A to Z only, so every position stays.
    for at, anchor in automaton.iter(text.encode().lower().decode()):
        if anchor == "digit":
            if at >= ip:
                if whole := IP.match(text, at):
                    ip = whole.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in whole[0].split(".")):
                        found["ip"].append(whole.span())
                else:
                    ip = DIGITS.match(text, at).end()
            if at >= chain:
                whole = DIGIT_CHAIN.match(text, at)
                chain = whole.end()
                digits = whole[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    found["card"].append(whole.span())
        elif anchor == "@":
            start = at
            while start > email and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (whole := EMAIL.match(text, start)):
                email = whole.end()
                found["email"].append(whole.span())
        elif anchor == "+":
            if (whole := PHONE.match(text, at)) and 8 <= sum("0" <= c <= "9" for c in whole[0]) <= 15:
                found["phone"].append(whole.span())
        elif anchor == "://":
            if whole := LOGIN.match(text, at - 2):
                found["login"].append((whole.start() + 3, whole.end()))
        elif at >= account and (whole := ACCOUNT.match(text, at + 1)) and sum("0" <= c <= "9" for c in whole[1]) >= 6:
            account = whole.end()
            found["account"].append(whole.span(1))
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each item replaced by its kind; of overlapping items the first and longest names all."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def with_personal_data(docs: DataFrame, text: str = "text", name: str = "personal_data") -> DataFrame:
    """Each row with the personal data in its whole text, as an array of kind, start and end.

    Kinds: ``email``; ``ip`` (four numbers up to 255); ``card`` (16 to 19
    digits that pass the Luhn check); ``phone`` (international, 8 to 15
    digits); ``login`` (user, password and host of a URL); ``account`` (an
    identifier with six digits or more right after a word that announces
    it).  Null and empty texts have none.  Positions count code points.
    """

    def make():
        automaton = anchors()
        return lambda block: [
            [dict(zip(("kind", "start", "end"), span)) for span in find_spans(value.decode(), automaton)] for value in block
        ]

    small_batches(docs.sparkSession)
    return docs.withColumn(name, text_udf(make, SPANS)(F.col(text)))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with personal data in the text masked by its kind; a null text stays null."""

    def make():
        automaton = anchors()

        def work(block: list[bytes]) -> list[str]:
            texts = [value.decode() for value in block]
            return [mask(value, find_spans(value, automaton)) for value in texts]

        return work

    small_batches(docs.sparkSession)
    masked = text_udf(make, T.StringType())(F.col(text))
    return docs.withColumn("_masked", masked).withColumn(text, F.expr(f"if(`{text}` IS NULL, NULL, _masked)")).drop("_masked")


def spans_text(spans: Column) -> Column:
    """Spans as one line of kind:start:end, comma-separated."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
