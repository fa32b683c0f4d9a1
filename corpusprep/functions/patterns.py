"""Regular expressions shared by every operator.

All patterns are written for ``java.util.regex`` (what Spark's ``regexp_*``
functions use) and keep the meaning of Python's ``re`` classes that the
cleaning rules are defined with. Java's own ``\\s``, ``\\w`` and ``\\d`` are
ASCII-only, so the classes are spelled out here.
"""

from __future__ import annotations

import string

# Python's \s: the 29 code points str.isspace() accepts, as a class body.
WS = (
    r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# The same code points as a Python set, for tests and driver-side checks.
WS_CODEPOINTS = frozenset(
    list(range(0x09, 0x0E))
    + list(range(0x1C, 0x21))
    + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

SPACES = f"[{WS}]+"

# Java tests single ASCII characters all at once, but ranges one by one. The patterns named _FAST
# find the same matches as those without it, but ask for the usual characters first.
_ALNUM = string.ascii_letters + string.digits

# Without single spaces between words, which one space would replace by itself.
SPACES_FAST = f"(?![{_ALNUM}])(?! [{_ALNUM}]){SPACES}"
CHUNK = f"[^{WS}]+"

_VISIBLE = "".join(f"\\x{c:02x}" for c in range(0x21, 0x7F))
CHUNK_FAST = f"(?:[{_VISIBLE}]++|[^{WS}])++"

# Python's \w without re.ASCII: letters, numbers and the underscore.
WORD = r"[\p{L}\p{N}_]+"

MENTION_OR_HASHTAG = "[@#]" + WORD
MENTION = "@" + WORD
HASHTAG = "#" + WORD
MENTION_GROUP = "@(" + WORD + ")"
HASHTAG_GROUP = "#(" + WORD + ")"

# Python's \d: decimal digits of any script.
DIGITS = r"\p{Nd}+"

SPECIAL = f"[^a-zA-Z0-9{WS}]"

SPECIAL_FAST = f"(?![{_ALNUM} ]){SPECIAL}"

# Links: lower-case http(s) scheme or www., up to whitespace, '<', '>' or '"'.
URL = f'https?://[^{WS}<>"]+|www\\.[^{WS}<>"]+'

_IN_URL = "".join(f"\\x{c:02x}" for c in range(0x21, 0x7F) if chr(c) not in '<>"')
URL_FAST = f'(?:https?://|www\\.)(?=[^{WS}<>"])(?:[{_IN_URL}]++|[^{WS}<>"])*+'

# English tokeniser: clitics are split off ("don't" -> "do", "n't").
CLITIC = r"(?i:n['’]t|['’](?:s|re|ve|ll|d|m))\b"
TOKEN = (
    f"{URL}|{CLITIC}"
    r"|\p{Nd}+(?:[.,]\p{Nd}+)+|[\p{L}\p{M}\p{N}_]+"
    f"|[^{WS}]"
)

# The same for lemmas from a lexicon: clitics go first and make no tokens.
DROPPED_CLITIC = r"(?i:n['’]t|['’](?:s|re|ve|ll|d|m))(?![\p{L}\p{N}_])"
LEXICON_TOKEN = (
    f"{URL}"
    r"|\p{Nd}+(?:[.,]\p{Nd}+)+|[\p{L}\p{M}\p{N}_]+"
    f"|[^{WS}]"
)

# Only letters, for "content word" filters.
LETTERS_ONLY = r"^\p{L}+$"


def literal_replacement(text: str) -> str:
    """Escape a replacement so ``regexp_replace`` inserts it verbatim."""
    return text.replace("\\", "\\\\").replace("$", "\\$")
