"""Personal data: plain patterns, and further spans proposed widely and selected by boosted trees.

Plain patterns find most e-mail addresses, IP addresses, card and phone numbers but
miss those that touch other numbers, and addresses with letters outside ASCII or with
"at" and "dot" written out. Wide generators therefore propose every run of neighbouring
number groups, and every name beside an at sign or word, overlapping as they may.
Boosted trees judge each proposal by its format and context; for each kind a
threshold calibrated on examples that the trees have not seen decides.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmint.llm.common import table
from segmint.llm.trees import boosted_probability, fit_boosted

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Patterns whose first part is a run: all but the first place of a run are passed over, so long runs take linear time.
_WHOLE_RUNS = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
}
#: Groups of digits and number signs between spaces; neighbours are proposed together.
_NUMBERS = re.compile(r"(?<![^\s(\[\"',:;=])[+(]?[0-9][().0-9+-]*(?: [+(]?[0-9][().0-9+-]*)*")
_WORDS = {"card": re.compile(r"card|visa|credit|cc", re.I), "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
          "ip": re.compile(r"\bip\b|host|server|address", re.I)}
#: A character of a name or domain label, in any script; a dot written out; an at sign or word.
_LETTER = r"[^\s\x00-,./:-@\[-^`{-\u00bf\u2000-\u206f\u3000-\u303f\uff00-\uff20]"
_DOT_WORD = r"(?:\s*[(\[{]\s*(?:dot|punkt|punto|point|\.)\s*[)\]}]\s*|\s+(?:dot|punkt|punto|point)\s+)"
_AT = re.compile(r"[@\uff20]\s*|[(\[{]\s*(?:at|\u00e4t|arroba|arobase|@)\s*[)\]}]\s*|(?<=\s)(?:at|\u00e4t|arroba|arobase)\s+", re.I)
_LABEL, _DOT, _WRITTEN = re.compile(_LETTER + "+"), re.compile(rf"\.|{_DOT_WORD}", re.I), re.compile(_DOT_WORD, re.I)
_PART = rf"{_LETTER}(?:{_LETTER}|[.+%&'])*+"
_NAME = re.compile(rf"(?:{_PART}{_DOT_WORD})*{_PART}(?=\s*\Z)", re.I)
#: A local part has at most 64 characters, a domain 127 labels; dots written out take more room.
_NAME_ROOM, _MOST_LABELS = 320, 127
_MAIL_WORDS = re.compile(r"mail|contact|kontakt|write|schreib|correo|courriel|reach", re.I)
_ENDINGS = set("com org net edu gov info biz io eu de at ch fr es it uk us nl be pl pt se dk no fi cz ie ca au mx ar br jp cn in ru рф укр срб 中国 公司 भारत".split())
#: Most number groups in one proposal: a phone number written in pairs of digits has as many.
MOST_GROUPS = 7
#: Made-up examples of each kind to fit on, and as many to calibrate with.
EXAMPLES = 400
#: Share of the selected examples that must be right.
PRECISION = 0.995


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found.split(".")))
    n = sum(c.isdigit() for c in found)
    return 10 <= n <= 15 if kind == "phone" else 14 <= n <= 19 and luhn(re.sub("[^0-9]", "", found))


def _matches(kind: str, text: str):
    """Leftmost non-overlapping matches of a plain pattern; one may begin within a run, where the last one ended."""
    if kind not in _WHOLE_RUNS:
        yield from PATTERNS[kind].finditer(text)
        return
    found = _WHOLE_RUNS[kind].search(text)
    while found:
        yield found
        found = PATTERNS[kind].match(text, found.end()) or _WHOLE_RUNS[kind].search(text, found.end())


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the plain patterns' valid matches, sorted."""
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS)
                  if kind != "email" or "@" in text for m in _matches(kind, text) if _valid(kind, m[0]))


def proposals(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every run of neighbouring number groups that could be a number of the kind."""
    found = []
    for region in _NUMBERS.finditer(text):
        if len(region[0]) < 7:
            continue
        groups = [(region.start() + m.start(), region.start() + m.end()) for m in re.finditer(r"[^ ]+", region[0])]
        for i, (start, _) in enumerate(groups):
            n = 0
            for a, b in groups[i:i + MOST_GROUPS]:
                n += sum(c.isdigit() for c in text[a:b])
                if n > 19:
                    break
                end = b - (text[b - 1] in ".,-(+")
                if n >= 4 and text.count(".", start, end) == 3 and a == start:
                    found.append((start, 1, end))
                if n >= 13:
                    found.append((start, 2, end))
                if 9 <= n <= 15:
                    found.append((start, 3, end))
    return found


def mail_proposals(text: str) -> list[tuple[int, int, int]]:
    """(start, 0, end) of every name, at sign or word, and domain of two labels or more."""
    found = []
    for at in _AT.finditer(text):
        ends, place = [], at.end()
        while len(ends) < _MOST_LABELS and (label := _LABEL.match(text, place)):
            ends.append(label.end())
            dot = _DOT.match(text, label.end())
            if not dot:
                break
            place = dot.end()
        if len(ends) < 2:
            continue
        room = max(0, at.start() - _NAME_ROOM)
        if name := _NAME.search(text[room:at.start()]):
            starts = [name.start(), *(name.start() + m.end() for m in _WRITTEN.finditer(name[0]))]
            found += [(room + start, 0, end) for start in starts for end in ends[1:]]
    return found


def mail_features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of one proposed e-mail address."""
    span = text[start:end]
    at = next(m for m in _AT.finditer(text, start, end) if m.start() > start)
    name, domain = text[start:at.start()], text[at.end():end]
    labels = _DOT.split(domain)
    last, sign = labels[-1], at[0].strip()
    return [kind, sign in "@\uff20", sign[0] in "([{", name[-1:].isspace(), at[0][-1:].isspace(), len(_WRITTEN.findall(domain)),
            len(_WRITTEN.findall(name)), len(labels), last.lower() in _ENDINGS, any(map(str.isdigit, last)), len(last),
            last[:1].isupper(), any(c in "._-+" or c.isdigit() for c in name), any(map(str.isalpha, name)), len(name), span.isascii(),
            bool(_MAIL_WORDS.search(text[max(0, start - 24):start])), bool(re.search(_DOT_WORD + r"\Z", text[max(0, start - 12):start], re.I)),
            bool((more := _DOT.match(text, end)) and _LABEL.match(text, more.end()))]


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of one proposal."""
    span = text[start:end]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    before, after = text[max(0, start - 24):start], text[end:end + 2]
    cue = _WORDS.get(KINDS[kind])
    return [kind, len(digits), len(groups), min(map(len, groups)), max(map(len, groups)), span[0] == "+", "+" in span[1:],
            "(" in span, span.count("(") == span.count(")"), "." in span, "-" in span, " " in span, luhn(digits),
            digits[0] in "3456", digits[0] == "0", max(int(g[:4]) for g in groups) <= 255 and max(map(len, groups)) <= 3,
            bool(cue and cue.search(before)), before[-1:].isdigit() or before[-2:-1].isdigit(),
            after[-1:].isdigit(), len(set(digits)) <= 2]


def _made_up(rng: random.Random) -> tuple[str, set[tuple[int, int, int]]]:
    """A made-up line of words and numbers, with the spans in it that are personal data."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))

    def card():
        number = rng.choice("3456") + digits(rng.choice((14, 14, 14, 13)))
        number += next(d for d in "0123456789" if luhn(number + d))
        return rng.choice((number, number, " ".join(re.findall(".{1,4}", number)), "-".join(re.findall(".{1,4}", number))))

    def phone():
        country = rng.choice(("1", "1", "44", "49", "33", "34"))
        return rng.choice((f"+{country} ({digits(3)}) {digits(3)}-{digits(4)}", f"+{country} {digits(3)} {digits(3)} {digits(4)}",
                           f"+{country}-{digits(3)}-{digits(3)}-{digits(4)}", f"+{country}{digits(10)}", f"({digits(3)}) {digits(3)}-{digits(4)}"))

    def other():
        return rng.choice((f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", f"{rng.randint(1, 9)}.{rng.randint(0, 20)}.{rng.randint(0, 9)}",
                           digits(rng.randint(1, 8)), f"{rng.randint(1, 999)}.{digits(2)}", digits(rng.randint(9, 19)), f"{digits(3)} {digits(3)} {digits(3)}",
                           f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}", f"{digits(4)} {digits(4)}", f"{rng.randint(256, 999)}.{digits(1)}.{digits(2)}.{digits(1)}"))

    text, true = "", set()
    for _ in range(rng.randint(2, 6)):
        kind = rng.choice((0, 0, 0, 1, 2, 3, 4, 4))
        part = [lambda: rng.choice(("the", "and", "order", "version", "call", "card", "of total", "is", "host")),
                lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)), card, phone, other][kind]()
        if kind in (1, 2, 3):
            true.add((len(text), kind, len(text) + len(part)))
        text += part + rng.choice((" ", " ", " ", ", ", ". "))
    return text, true


def _made_up_mail(rng: random.Random) -> tuple[str, set[tuple[int, int, int]]]:
    """A made-up line of words, prices and sites, with the e-mail addresses in it that plain patterns miss."""
    word = lambda letters="abcdefghijklmnoprstuvwz": "".join(rng.choice(letters) for _ in range(rng.randint(2, 10)))
    accented = lambda: (w := word())[:(k := rng.randint(0, len(w)))] + rng.choice("äöüéèñçøłßжλ") + w[k:]
    ending = lambda: rng.choice(sorted(_ENDINGS))

    def address():
        form = rng.randint(0, 4)
        name = [rng.choice((word, word, accented))() for _ in range(rng.choice((1, 1, 2)))]
        labels = [rng.choice((word, word, accented))() for _ in range(rng.choice((1, 1, 2)))] + [ending()]
        if form < 2:  # the letter before the at sign, or the first one after it, is not ASCII
            name, labels = (name[:-1] + [word() + rng.choice("éüñж")], labels) if form else (name, ["ü" + word(), *labels[1:]])
            return ".".join(name) + "@" + ".".join(labels)
        at = rng.choice((" (at) ", " [at] ", "(at)", "[at]", " {at} ", " (AT) ", " @ ") if form < 4 else (" at ", " AT "))
        dot = "." if form == 2 else rng.choice((" dot ", " DOT ") if form == 4 else (" (dot) ", " [dot] ", "[dot]", " dot "))
        return rng.choice((".", dot)).join(name) + at + dot.join(labels)

    def other():
        return rng.choice((f"{word()} at {word()}.{ending()}", f"{word()} at {word()} dot {word()}", f"{rng.randint(1, 99)} @ {rng.randint(1, 99)}.{rng.randint(10, 99)}",
                           f"{word()} @{word()}.{word()}", f"{word()} (at) {word()}.{word().title()}", f"{word()} at {rng.randint(1, 12)}.{rng.randint(10, 59)}"))

    text, true = "", set()
    for _ in range(rng.randint(2, 6)):
        kind = rng.choice((0, 0, 1, 2))
        part = (word, address, other)[kind]() if kind else rng.choice(("write to", "e-mail:", "contact", "and", "the", "seen", word()))
        if kind == 1:
            true.add((len(text), 0, len(text) + len(part)))
        text += part + rng.choice((" ", " ", ", ", ". "))
    return text, true


#: Made-up lines, proposals and their features: for numbers and for e-mail addresses.
_WIDE = ((_made_up, proposals, features), (_made_up_mail, mail_proposals, mail_features))


@lru_cache(maxsize=1)
def selector() -> tuple[list, np.ndarray]:
    """Boosted trees for numbers and for addresses, and for each kind the least probability at which selections are right often enough."""
    models, limits = [], np.ones(len(KINDS))
    for made_up, proposed, described in _WIDE:
        rng = random.Random(7)

        def examples():
            x, y = [], []
            for _ in range(EXAMPLES * len(KINDS)):
                text, true = made_up(rng)
                for p in proposed(text):
                    x.append(described(text, *p))
                    y.append(p in true)
            return np.array(x, float), np.array(y, float)

        models.append(fit_boosted(*examples()))
        x, y = examples()
        p = boosted_probability(models[-1], x)
        for kind in np.unique(x[:, 0]).astype(int):
            own = np.flatnonzero(x[:, 0] == kind)
            own = own[np.argsort(-p[own], kind="stable")]
            right = np.cumsum(y[own]) / np.arange(1, len(own) + 1)
            good = np.flatnonzero(right >= PRECISION)
            limits[kind] = max(0.5, p[own][good[-1]]) if len(good) else 2.0
    return models, limits


def further_spans(text: str, plain: list[tuple[int, int, int]], models: list, limits: np.ndarray) -> list[tuple[int, int, int]]:
    """Selected proposals that touch no plain span, the most probable first where they overlap.

    An address may contain a plain one that ends or begins within a word, at a letter outside ASCII.
    """
    free = lambda s, spans: all(s[2] <= a or b <= s[0] for a, _, b in spans)
    cut = [s for s in plain if s[1] == 0 and (_LABEL.match(text, s[2]) or s[0] and _LABEL.match(text, s[0] - 1))]
    whole = [s for s in plain if s not in cut] if cut else plain
    open_, probability = [], np.zeros(0)
    for model, (_, proposed, described) in zip(models, _WIDE):
        mail = proposed is mail_proposals
        own = [p for p in proposed(text) if free(p, whole if mail else plain)
               and (not mail or all(free(p, [s]) or p[0] <= s[0] and s[2] <= p[2] for s in cut))]
        if own:
            open_ += own
            probability = np.r_[probability, boosted_probability(model, np.array([described(text, *p) for p in own], float))]
    if not open_:
        return []
    taken: list[tuple[int, int, int]] = []
    for k in np.lexsort(([-(p[2] - p[0]) for p in open_], -probability)):
        if probability[k] >= limits[open_[k][1]] and free(open_[k], taken):
            taken.append(open_[k])
    return taken


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    out, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """``docs`` with ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_spans`` and ``spans``.

    Counts and ``base_spans`` are those of the plain patterns, ``spans`` has selected
    proposals as well, both as ``kind:start:end`` in code points, by start.
    With ``redact``, the text is replaced by one without the spans' contents.
    A null text stays null and has no spans. Columns of ``docs`` with these names are replaced.
    """
    added = [f"n_{kind}" for kind in KINDS] + ["base_spans", "spans"]
    docs = docs.drop(*added)
    models, limits = selector()
    schema = StructType(list(docs.schema))
    for name in added:
        schema = schema.add(name, "long" if name[:2] == "n_" else "string")

    def run(batches):
        for batch in batches:
            rows, texts = [], []
            for text in batch.column("text").to_pylist():
                plain = plain_spans(text) if text else []
                spans = plain + further_spans(text, plain, models, limits) if text else []
                kinds = [kind for _, kind, _ in plain]
                rows.append([*map(kinds.count, range(len(KINDS))), _listed(plain), _listed(spans)])
                texts.append(redacted(text, spans) if redact and spans else text)
            columns = dict(zip(batch.schema.names, batch.columns))
            if redact:
                columns["text"] = pa.array(texts, batch.schema.field("text").type)
            for k, name in enumerate(added):
                columns[name] = pa.array([r[k] for r in rows], pa.int64() if name[:2] == "n_" else pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, schema)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: plain counts and digest, and all spans."""
    return find_personal_data(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
