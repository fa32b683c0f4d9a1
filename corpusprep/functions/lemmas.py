"""English tokens and approximate lemmas as column expressions.

Tokens: URLs, clitics (``n't``, ``'s`` ...), decimal numbers, runs of letters,
marks, digits and ``_``, and single other characters, so punctuation becomes
its own token. Stop words are dropped; the clitics a contraction is split into
count as stop words too.

Lemmas: a small table of irregular English forms, then ordered suffix rules.
This is an approximation of a statistical lemmatiser: without part of speech a
rule cannot tell the noun "saw" from the verb. For exact control, pass a user
lexicon to :func:`corpusprep.plans.lemmas.lexicon_lemmatize`.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusprep.functions import patterns as P
from corpusprep.functions.stopwords import default_stopwords

# Common English irregular forms and their lemmas.
IRREGULAR_LEMMAS = {
    "am": "be", "are": "be", "is": "be", "was": "be", "were": "be", "been": "be", "being": "be",
    "has": "have", "had": "have", "having": "have",
    "does": "do", "did": "do", "done": "do", "doing": "do",
    "went": "go", "gone": "go", "goes": "go",
    "made": "make", "making": "make", "took": "take", "taken": "take", "taking": "take",
    "came": "come", "coming": "come", "saw": "see", "seen": "see", "knew": "know", "known": "know",
    "got": "get", "gotten": "get", "gave": "give", "given": "give", "giving": "give",
    "found": "find", "thought": "think", "told": "tell", "became": "become",
    "left": "leave", "felt": "feel", "brought": "bring", "began": "begin", "begun": "begin",
    "kept": "keep", "held": "hold", "wrote": "write", "written": "write", "writing": "write",
    "stood": "stand", "heard": "hear", "meant": "mean", "met": "meet", "ran": "run",
    "paid": "pay", "sat": "sit", "spoke": "speak", "spoken": "speak", "led": "lead",
    "grew": "grow", "grown": "grow", "lost": "lose", "fell": "fall", "fallen": "fall",
    "sent": "send", "built": "build", "understood": "understand", "drew": "draw",
    "drawn": "draw", "broke": "break", "broken": "break", "spent": "spend", "rose": "rise",
    "risen": "rise", "drove": "drive", "driven": "drive", "bought": "buy", "wore": "wear",
    "worn": "wear", "chose": "choose", "chosen": "choose", "ate": "eat", "eaten": "eat",
    "sold": "sell", "caught": "catch", "taught": "teach", "fought": "fight", "sang": "sing",
    "sung": "sing", "swam": "swim", "flew": "fly", "flown": "fly", "forgot": "forget",
    "forgotten": "forget", "slept": "sleep", "won": "win", "said": "say", "says": "say",
    "children": "child", "men": "man", "women": "woman", "people": "person", "mice": "mouse",
    "feet": "foot", "teeth": "tooth", "geese": "goose", "leaves": "leaf", "lives": "life",
    "wives": "wife", "knives": "knife", "wolves": "wolf", "halves": "half", "selves": "self",
    "better": "good", "best": "good", "worse": "bad", "worst": "bad",
    "n't": "not", "'s": "'s", "'re": "be", "'ve": "have", "'ll": "will", "'d": "would", "'m": "be",
    "ca": "can", "wo": "will",
}

# Ordered suffix rules: (pattern on the lower-cased word, replacement).
SUFFIX_RULES = (
    (r"^(\p{L}{2,})ies$", "$1y"),
    (r"^(\p{L}+(?:ss|sh|ch|x|z))es$", "$1"),
    (r"^(\p{L}{2,}[^aeiousy'])s$", "$1"),
    (r"^(\p{L}*[aeiou])([bdgmnprt])\2ing$", "$1$2"),
    (r"^(\p{L}*[^aeiou][aeiou][cgksvz])ing$", "$1e"),
    (r"^(\p{L}{3,})ing$", "$1"),
    (r"^(\p{L}*[aeiou])([bdgmnprt])\2ed$", "$1$2"),
    (r"^(\p{L}{2,})ied$", "$1y"),
    (r"^(\p{L}*[^aeiou][aeiou][cgkrsvz])ed$", "$1e"),
    (r"^(\p{L}{3,})ed$", "$1"),
)

# Pieces a contraction splits into; they are dropped like stop words.
CLITIC_STOPWORDS = ("n't", "n’t", "'s", "’s", "'re", "’re", "'ve", "’ve", "'ll", "’ll",
                    "'d", "’d", "'m", "’m", "ca", "wo")


@functools.lru_cache(maxsize=1)
def english_token_stopwords() -> tuple[str, ...]:
    return tuple(sorted(set(default_stopwords()["english"]) | set(CLITIC_STOPWORDS)))


def tokenize(col: Column, stopwords: tuple[str, ...] | None = None) -> Column:
    """English tokens of ``col`` without stop words; NULL for NULL."""
    stop = english_token_stopwords() if stopwords is None else stopwords
    spaced = F.regexp_replace(col, F.lit(P.CLITIC), F.lit(" $0"))
    tokens = F.regexp_extract_all(spaced, F.lit(P.TOKEN), F.lit(0))
    stop_list = sorted(set(stop))
    return F.filter(tokens, lambda t: ~F.lower(t).isin(stop_list))


def _irregular_map() -> Column:
    items = []
    for form, lemma in sorted(IRREGULAR_LEMMAS.items()):
        items += [F.lit(form), F.lit(lemma)]
    return F.create_map(*items)


def lemma_of(token: Column) -> Column:
    """Approximate lemma of one English token (lower case)."""
    low = F.lower(token)
    ruled = None
    for pattern, repl in SUFFIX_RULES:
        cond = low.rlike(pattern)
        out = F.regexp_replace(low, F.lit(pattern), F.lit(repl))
        ruled = F.when(cond, out) if ruled is None else ruled.when(cond, out)
    ruled = ruled.otherwise(low)
    # Every rule needs one of these endings; testing them first spares most
    # tokens the rule patterns.
    may_change = low.endswith("s") | low.endswith("ing") | low.endswith("ed")
    return F.coalesce(F.try_element_at(_irregular_map(), low), F.when(may_change, ruled).otherwise(low))


def tokenize_lemmas(col: Column, stopwords: tuple[str, ...] | None = None) -> Column:
    """As :func:`tokenize`, each kept token replaced by its approximate lemma."""
    return F.transform(tokenize(col, stopwords), lemma_of)


def lemmatize(col: Column, stopwords: tuple[str, ...] | None = None) -> Column:
    """Lemmas of the non-stop tokens joined by single spaces."""
    return F.array_join(tokenize_lemmas(col, stopwords), " ")
