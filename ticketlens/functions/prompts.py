"""Prompt templates and their rendering as column expressions.

A template is text with a ``{context}`` slot and, optionally, a ``{query}``
slot.  The retrieved context comes first and the instructions after it;
``operators.tokens`` keeps the instructions whole when a
prompt has to be cut to the generator's input limit.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# For the basic job: why repairs take as long as they do.
ANALYTICAL_TEMPLATE = (
    "Tickets on equipment repairs:\n{context}\n\n"
    "Question: what makes some of these repairs slow, and what do the slow ones have in common?"
)

# For the executive job: a briefing that ends in actions.
EXECUTIVE_TEMPLATE = (
    "Repair tickets, the most relevant first:\n{context}\n\n"
    "Brief the head of operations on them in one paragraph. Say what keeps failing and why, "
    "then name two or three measures that would stop it."
)

TEMPLATES = {"basic": ANALYTICAL_TEMPLATE, "executive": EXECUTIVE_TEMPLATE}
_SLOT = re.compile(r"\{(context|query)\}")


def template_parts(template: str) -> list[tuple[str, str]]:
    """The template as ``("text", s)`` and ``("slot", name)`` pieces, in order."""
    parts, pos = [], 0
    for m in _SLOT.finditer(template):
        if m.start() > pos:
            parts.append(("text", template[pos:m.start()]))
        parts.append(("slot", m.group(1)))
        pos = m.end()
    if pos < len(template):
        parts.append(("text", template[pos:]))
    return parts


def template_text(template: str) -> str:
    """The template's fixed text (slots removed), for budgeting tokens."""
    return "".join(v for kind, v in template_parts(template) if kind == "text")


def render(template: str, context: Column | str = "context", query: Column | str | None = None) -> Column:
    """The prompt for each row: ``template`` with its slots filled (null as empty)."""
    cols = {
        "context": F.col(context) if isinstance(context, str) else context,
        "query": (F.col(query) if isinstance(query, str) else query) if query is not None else F.lit(""),
    }
    pieces = [
        F.lit(v) if kind == "text" else F.coalesce(cols[v], F.lit("")) for kind, v in template_parts(template)
    ]
    return F.concat(*pieces)
