"""Column expressions that read chat messages: intent votes and request tags.

Each rule is a case-insensitive regular expression evaluated JVM-side with
``rlike``; a message is never sent to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

QUESTION_WORDS = ["what", "how", "why", "when", "where", "which", "who"]
AUXILIARIES = ["is", "are", "can", "does", "do", "should"]

# Intent name -> (words that vote for it, weight of the vote), in tie order after 'ask'.
INTENT_WORDS = {
    "create": (["create", "make", "build", "add"], 1.4),
    "edit": (["edit", "change", "update", "rename"], 1.2),
    "run": (["run", "execute"], 1.0),
    "search": (["find", "search", "show"], 0.8),
}
INTENT_ORDER = ["ask", "create", "edit", "run", "search"]

# Words that tell what a message is about; each list is looked up word by word.
FAULT_WORDS = ["bug", "error", "crash", "crashes", "broken", "fails", "failed", "failure", "wrong", "exception"]
WISH_WORDS = ["feature", "support", "wish", "improvement", "option", "enhancement"]
# A message asks for writing if it says so, or orders one of these to be made or changed.
WRITE = "write"
TEXT_KINDS = ["letter", "email", "text", "note", "article", "story", "poem", "essay"]


def _any_word(words: list[str]) -> str:
    return r"(?i)\b(" + "|".join(words) + r")\b"


def intent_scores(text) -> dict[str, Column]:
    t = F.coalesce(col_of(text), F.lit(""))
    asks_mark = F.rtrim(t).endswith("?")
    leads_question = t.rlike(r"(?i)^\s*(" + "|".join(QUESTION_WORDS) + r")\b")
    leads_aux = t.rlike(r"(?i)^\s*(" + "|".join(AUXILIARIES) + r")\b")
    ask = (F.when(asks_mark, 1.5).otherwise(0.0) + F.when(leads_question, 1.2).otherwise(0.0)
           + F.when(leads_aux, 0.6).otherwise(0.0)
           + F.when(asks_mark & leads_question, 0.6).otherwise(0.0))
    scores = {"ask": ask}
    for name, (words, weight) in INTENT_WORDS.items():
        scores[name] = F.when(t.rlike(_any_word(words)), weight).otherwise(0.0)
    return scores


def intent_label(text) -> Column:
    """Struct(intent, confidence): the highest vote, ties in INTENT_ORDER, 'other' when none."""
    scores = intent_scores(text)
    best = F.greatest(*[scores[n] for n in INTENT_ORDER])
    label = F.when(best <= 0, F.lit("other"))
    for name in INTENT_ORDER:
        label = label.when(scores[name] == best, F.lit(name))
    confidence = F.lit(0.35) + F.lit(0.3) * F.least(best, F.lit(2.0))
    return F.struct(label.alias("intent"), confidence.alias("confidence"))


def _words(text) -> Column:
    """The words of a message in lower case; a null message has none."""
    return F.split(F.lower(F.coalesce(col_of(text), F.lit(""))), r"[^\p{L}\p{N}']+")


def _has_any(text, words: list[str]) -> Column:
    return F.arrays_overlap(_words(text), F.array(*(F.lit(w) for w in words)))


def reports_or_wishes(text) -> Column:
    """True for a message that reports a fault or asks for a feature."""
    return _has_any(text, FAULT_WORDS + WISH_WORDS)


def asks_for_writing(text) -> Column:
    """True for a message that asks to have a text written or reworked."""
    orders = INTENT_WORDS["create"][0] + INTENT_WORDS["edit"][0]
    return _has_any(text, [WRITE]) | (_has_any(text, orders) & _has_any(text, TEXT_KINDS))


def asks_for_usage(text) -> Column:
    """True for a question that documentation answers: how to do something."""
    return (intent_label(text)["intent"] == "ask") & F.array_contains(F.slice(_words(text), 1, 2), "how")


def leading_command(text) -> Column:
    """The first sentence, if its first word is a verb that orders something; else null."""
    orders = [WRITE] + [w for words, _ in INTENT_WORDS.values() for w in words]
    sentence = F.trim(F.get(F.split(F.ltrim(col_of(text)), r"[.!?\n]", 2), 0))
    return F.when(F.get(_words(sentence), 0).isin(orders), sentence)
