"""Personal data found by anchor expansion.

One Aho-Corasick pass over a text reports its anchors: at-signs, plus signs,
digits, the ``://`` of a link, and cue words such as ``iban`` or ``passport``.
A small parser per anchor then expands to both sides, fixes the boundaries and
validates what it found.  The parsers never go back behind what they have
consumed, so the work grows with the length of the text, however odd it is.

Kinds, in the order in which spans with the same start are listed:

- ``email``, ``ip`` (parts up to 255), ``card`` (12 to 19 digits that pass the
  Luhn test), ``phone`` (international form, 9 to 15 digits);
- ``login_url``: a link that carries a user name or password before its host;
- ``account``: the number after a cue word, with at least six digits (an IBAN
  must pass its checksum).
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .spans import SPANS

KINDS = ["email", "ip", "card", "phone", "login_url", "account"]
CUES = ["iban", "account", "acct", "passport", "ssn", "social security", "driver license"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEMES = ("https", "http", "ftps", "sftp", "ftp", "ssh")
_LOGIN = re.compile(r"://[^\s/@:?#]+(?::[^\s/@?#]*)?@[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s\"'<>]*)?")
_AFTER_CUE = re.compile(r"(?:[ ]?(?:number|no\.?|nr\.?|#))?[ ]?[:=#]?[ ]?")
_ACCOUNT = re.compile(r"[A-Za-z0-9]+(?:[ -][A-Za-z0-9]*[0-9][A-Za-z0-9]*)*")


@cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    found.add_word("://", ("link", 3))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize(), cue.title()}:
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _iban(code: str) -> bool:
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", code):
        return False
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _account_after(text: str, cue_start: int, at: int):
    """The (start, end) of the identifier that a cue word ending at ``at`` announces."""
    if cue_start and text[cue_start - 1].isalnum() or at < len(text) and text[at].isalpha():
        return None
    begin = _AFTER_CUE.match(text, at).end()
    if begin == at or not (m := _ACCOUNT.match(text, begin)):
        return None
    code = re.sub("[ -]", "", m[0])
    if text[cue_start:at].lower() == "iban":
        return m.span() if _iban(code.upper()) else None
    return m.span() if 6 <= sum(c.isdigit() for c in code) <= 20 else None


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in one text, ordered by start, then kind."""
    found: list[tuple[str, int, int]] = []
    done = dict.fromkeys([*KINDS, "digits"], 0)
    for last, (anchor, length) in _anchors().iter(text or ""):
        at = last + 1 - length
        if anchor == "digit":
            if at >= done["ip"] and at >= done["digits"]:
                if m := _IP.match(text, at):
                    done["ip"] = m.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
                        found.append(("ip", at, m.end()))
                else:
                    done["digits"] = _DIGITS.match(text, at).end()
            if at >= done["card"] and (m := _CARD.match(text, at)):
                done["card"] = m.end()
                if m.end() - at <= 37 and 12 <= len(code := re.sub("[ -]", "", m[0])) <= 19 and _luhn(code):
                    found.append(("card", at, m.end()))
        elif anchor == "at":
            if m := _DOMAIN.match(text, at + 1):
                begin = at
                while begin > done["email"] and text[begin - 1] in _LOCAL:
                    begin -= 1
                if begin < at:
                    done["email"] = m.end()
                    found.append(("email", begin, m.end()))
        elif anchor == "plus":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                done["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append(("phone", at, m.end()))
        elif anchor == "link":
            scheme = next((s for s in _SCHEMES if text[max(0, at - len(s)):at].lower() == s), None)
            if scheme and at >= done["login_url"] and (m := _LOGIN.match(text, at)):
                done["login_url"] = m.end()
                found.append(("login_url", at - len(scheme), m.end()))
        elif at >= done["account"] and (span := _account_after(text, at, last + 1)):
            done["account"] = span[1]
            found.append(("account", *span))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t.as_py())] for t in texts], kind)


def find_personal_data(docs: DataFrame, text: str = "text", output: str = "personal_spans") -> DataFrame:
    """``docs`` with a column ``output``: the spans of personal data in the text.

    Null and empty texts have no spans.  Repeated rows stay.  A column of the
    same name as ``output`` is replaced; all others pass through.
    """
    return docs.withColumn(output, _spans(F.col(text)))


@F.arrow_udf(StringType())
def _masked(texts: pa.Array) -> pa.Array:
    return pa.array([mask(t.as_py()) for t in texts], pa.string())


def mask(text: str | None) -> str | None:
    """The text with each span replaced by ``[kind]``; overlapping spans are masked as one."""
    parts, at = [], 0
    for kind, start, end in personal_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def mask_personal_data(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; null texts stay null."""
    return docs.withColumn(text, _masked(F.col(text)))
