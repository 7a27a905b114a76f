"""The dashboard snapshot document: project counters, language counts and the title string."""

from __future__ import annotations

from pyspark.sql import Column

from eventide.functions.json import json_map_text, json_object_text, json_scalar, json_string_literal
from eventide.functions.text import PROJECTS


def snapshot_document(projects: dict[str, Column], languages: Column, wordcloud: Column) -> Column:
    """The JSON body the dashboard endpoint receives, as Python's ``json.dumps`` writes it.

    ``{"linechart": {<4 counters>}, "languages": {<name>: n, ...}, "wordcloud": "..."}``,
    counters in the order wikidata, wiktionary, wikipedia, wikimedia and languages in the
    map's own order.
    """
    linechart = json_object_text((p, json_scalar(projects[p], "integer")) for p in PROJECTS)
    return json_object_text([
        ("linechart", linechart),
        ("languages", json_map_text(languages, "integer")),
        ("wordcloud", json_string_literal(wordcloud)),
    ])
