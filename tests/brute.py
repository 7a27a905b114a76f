"""Plain-Python statements of what the jobs compute, used as brute-force references in tests."""

from __future__ import annotations

import json
import re

LANG = {"en": "English", "de": "German", "fr": "French", "es": "Spanish", "ru": "Russian", "ja": "Japanese",
        "nl": "Dutch", "it": "Italian", "sv": "Swedish", "pl": "Polish", "vi": "Vietnamese", "pt": "Portuguese",
        "ar": "Arabic"}
PROJECTS = ("wikidata", "wiktionary", "wikipedia", "wikimedia")


def change(event: str, data: str | None):
    """(server_url, server_name, title) of a valid change, or None."""
    if event != "message" or data is None:
        return None
    try:
        o = json.loads(data)
    except Exception:
        return None
    if not isinstance(o, dict) or not isinstance(o.get("server_url"), str):
        return None
    url = o["server_url"]
    if "wikipedia" in url and not (isinstance(o.get("title"), str) and isinstance(o.get("server_name"), str)):
        return None
    return url, o.get("server_name"), o.get("title")


def host_prefix(s: str) -> str:
    return s[:s.find("wikipedia") - 1]


def language(server_name: str) -> str:
    return LANG.get(host_prefix(server_name), "Other")


def fill(template: str, m: re.Match) -> str:
    return re.sub(r"\$(\d)", lambda g: m.group(int(g.group(1))) or "", template)
