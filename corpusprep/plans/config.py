"""Cleaning configuration: the 24 settings, their defaults and validation.

A configuration is a JSON object written by a user. It is merged over the
defaults key by key; a value of the wrong JSON type, or a language without a
stop-word list, is reset to its default with a warning. Unknown keys are
ignored. Text that is not JSON at all (or is blank or NULL) is "unreadable"
and gives all defaults; JSON that is not an object is "rejected" and a job
must refuse to run with it.

Resolution is a small per-configuration step, so it runs in plain Python: on
the driver for a job's own configuration, and inside ``mapInPandas`` when a
whole table of stored configurations is resolved.
"""

from __future__ import annotations

import json
import logging
import re
from dataclasses import dataclass, field
from typing import Any

from corpusprep.functions.stopwords import SUPPORTED_LANGUAGES

log = logging.getLogger(__name__)

# The 16 switches, in the order the cleaning stages use them.
FLAG_KEYS = (
    "remove_emojis",
    "replace_emojis",
    "describe_emojis",
    "remove_urls",
    "replace_urls",
    "remove_mentions_and_hashtags",
    "replace_mentions",
    "replace_hashtags",
    "remove_numbers",
    "replace_numbers",
    "remove_special_characters",
    "replace_special_characters",
    "remove_accents",
    "remove_stopwords",
    "lemmatize",
    "to_lower",
)

# The 7 text settings and their defaults.
STRING_DEFAULTS = {
    "emoji_replacement": "EMOJI",
    "url_replacement": "URL",
    "mention_replacement": "MENTION",
    "hashtag_replacement": "HASHTAG",
    "number_replacement": "NUMBER",
    "special_character_replacement": " ",
    "language": "english",
}

DEFAULTS: dict[str, Any] = {
    **{k: False for k in FLAG_KEYS},
    **STRING_DEFAULTS,
    "custom_stopwords": [],
}

ALL_KEYS = tuple(DEFAULTS)


class RejectedConfigError(ValueError):
    """The configuration is JSON but not an object; no job may run with it."""


@dataclass(frozen=True)
class CleaningConfig:
    """The resolved settings a cleaning job runs with."""

    remove_emojis: bool = False
    replace_emojis: bool = False
    describe_emojis: bool = False
    remove_urls: bool = False
    replace_urls: bool = False
    remove_mentions_and_hashtags: bool = False
    replace_mentions: bool = False
    replace_hashtags: bool = False
    remove_numbers: bool = False
    replace_numbers: bool = False
    remove_special_characters: bool = False
    replace_special_characters: bool = False
    remove_accents: bool = False
    remove_stopwords: bool = False
    lemmatize: bool = False
    to_lower: bool = False
    emoji_replacement: str = "EMOJI"
    url_replacement: str = "URL"
    mention_replacement: str = "MENTION"
    hashtag_replacement: str = "HASHTAG"
    number_replacement: str = "NUMBER"
    special_character_replacement: str = " "
    language: str = "english"
    custom_stopwords: tuple[str, ...] = ()

    @classmethod
    def from_settings(cls, settings: dict[str, Any]) -> "CleaningConfig":
        values = dict(settings)
        values["custom_stopwords"] = tuple(values.get("custom_stopwords") or ())
        return cls(**{k: values[k] for k in ALL_KEYS if k in values})

    def with_flags(self, *flags: str, **values: Any) -> "CleaningConfig":
        data = {k: getattr(self, k) for k in ALL_KEYS}
        for f in flags:
            if f not in FLAG_KEYS:
                raise KeyError(f"unknown flag {f!r}")
            data[f] = True
        data.update(values)
        return CleaningConfig.from_settings(data)


@dataclass
class Resolution:
    """Outcome of resolving one configuration text."""

    state: str  # 'ok', 'unreadable' or 'rejected'
    settings: dict[str, Any] = field(default_factory=dict)
    origins: dict[str, str] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)

    def config(self) -> CleaningConfig:
        if self.state == "rejected":
            raise RejectedConfigError("configuration is JSON but not an object")
        return CleaningConfig.from_settings(self.settings)


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _valid(key: str, value: Any) -> bool:
    if key in FLAG_KEYS:
        return type(value) is bool
    if key == "custom_stopwords":
        return isinstance(value, list) and all(isinstance(v, str) for v in value)
    if key == "language":
        return isinstance(value, str) and value in SUPPORTED_LANGUAGES
    return isinstance(value, str)


def resolve_config_text(text: str | None) -> Resolution:
    """Validate one JSON configuration and merge it over the defaults."""
    if text is None or not text.strip():
        return Resolution(
            "unreadable",
            dict(DEFAULTS),
            {k: "default" for k in ALL_KEYS},
            ["configuration is empty; using defaults"],
        )
    try:
        parsed = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError) as exc:
        return Resolution(
            "unreadable",
            dict(DEFAULTS),
            {k: "default" for k in ALL_KEYS},
            [f"configuration is not valid JSON ({exc}); using defaults"],
        )
    if not isinstance(parsed, dict):
        return Resolution("rejected", warnings=["configuration is not a JSON object"])
    settings: dict[str, Any] = {}
    origins: dict[str, str] = {}
    warnings: list[str] = []
    for key in ALL_KEYS:
        if key not in parsed:
            settings[key], origins[key] = DEFAULTS[key], "default"
        elif _valid(key, parsed[key]):
            settings[key], origins[key] = parsed[key], "given"
        else:
            settings[key], origins[key] = DEFAULTS[key], "reset"
            warnings.append(f"invalid value for {key}: {parsed[key]!r}; using {DEFAULTS[key]!r}")
    return Resolution("ok", settings, origins, warnings)


def to_json_text(value: Any) -> str:
    """Compact JSON text of a resolved value, non-ASCII kept as is.

    Half a surrogate pair has no UTF-8 form and stays escaped.
    """
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def load_config(text: str | None) -> CleaningConfig:
    """Resolve a job's configuration once, logging one warning per problem.

    Raises :class:`RejectedConfigError` for JSON that is not an object.
    """
    res = resolve_config_text(text)
    for w in res.warnings:
        log.warning("cleaning config: %s", w)
    return res.config()


def load_config_file(path: str | None) -> CleaningConfig:
    """Read a configuration file; without a path or a readable file the defaults hold."""
    text = None
    if path is not None:
        try:
            with open(path, encoding="utf-8") as handle:
                text = handle.read()
        except (OSError, UnicodeDecodeError) as error:
            log.warning("cleaning config %s can't be read, using defaults: %s", path, error)
    return load_config(text)
