"""Text composition and the two rewrite rule chains, as native column expressions.

The cleaning rules were written against Python's ``re`` module.  Spark runs
``java.util.regex``, whose defaults differ (ASCII ``\\s``, ``.`` stopping at
``\\r``, ASCII word boundaries), so the patterns here spell out Python's
classes explicitly instead of relying on dialect flags:

* white space is every character for which Python's ``str.isspace()`` holds;
* a word character is a Unicode letter, a Unicode number or ``_`` (Python's
  ``\\w`` for text patterns), so ``\\b`` before a word is a negative look-behind;
* ``.`` is any character but a newline.

Rules are data: a chain is a list of ``(pattern, replacement)`` pairs applied
in order with ``regexp_replace``, so callers can pass their own chain.  Every
rule stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white space, the code points for which str.isspace() is true: Unicode's
# White_Space and the four separator controls.  Listed as ranges, a class is tried
# range by range on every letter of a text.
PY_SPACE_CHARS = r"\x{1C}-\x{1F}\p{IsWhite_Space}"
WS = f"[{PY_SPACE_CHARS}]"
NON_WS = f"[^{PY_SPACE_CHARS}]"
# Python's word characters for text patterns: letters, numbers, underscore.
WORD_CLASS = r"[\p{L}\p{N}_]"
# Python's "." without DOTALL.
ANY = r"[^\n]"
# Characters that make a text more than digits, underscores and symbols:
# letters and the numbers that are not decimal digits (Python's \w minus \d and _).
NON_SYMBOL = r"[\p{L}\p{Nl}\p{No}]"
ASCII_LETTER = "[A-Za-z]"

STRIP = (rf"\A{WS}+|{WS}+\z", "")
SYMBOL_RUNS = (r"[*•#_\-]+", " ")
SPACE_RUNS = (f"{WS}{{2,}}", " ")


def label(phrase: str) -> str:
    """``phrase`` at a word's start, in any case, with or without a colon.

    The word's start is looked for behind the phrase, so only where the phrase stands.
    """
    return rf"(?iu){phrase}(?<!{WORD_CLASS}{phrase}):?"


# Label phrases: no closing boundary, and "Resolution" runs before
# "Proposed Resolution", exactly as the original rule list is ordered.
LABEL_RULES = [
    (label("Issue"), "The issue is"),
    (label("Resolution"), "The resolution was"),
    (label("Proposed Resolution"), "The proposed resolution is"),
    (label("Status"), "Current status:"),
]
LINK_RULES = [
    (rf"http{NON_WS}+|www{NON_WS}+|\[{ANY}*?\]\({ANY}*?\)", ""),
    (rf"\[{ANY}*?\|mailto:[^\]]*\]", ""),
]
BOILERPLATE_RULES = [
    (rf"(?iu)Thank you{ANY}*", ""),
    (rf"(?iu)Hello{ANY}*?!", ""),
]

# The full cleaning chain used for retrieval text.
CLEAN_RULES = (
    [SYMBOL_RUNS, SPACE_RUNS] + LABEL_RULES + LINK_RULES + BOILERPLATE_RULES + [SPACE_RUNS, STRIP]
)
# Markup normalisation applied to each retrieved text before it joins a context.
NORMALIZE_RULES = [SYMBOL_RUNS, SPACE_RUNS, STRIP]

# The lighter rewrite: literal, case-sensitive label replacements, then one
# case-insensitive deletion of stock phrases.
REWRITE_LITERALS = [
    ("Issue:", "The issue is"),
    ("Proposed Resolution:", "The proposed resolution is"),
    ("Status:", "Current status:"),
    ("Hello", ""),
]
REWRITE_DELETE = (rf"(?iu)(Thank you|Please provide|Hello{ANY}*?!)", "")

# Values the ticket tool writes for a missing label.
NULL_MARKERS = ["N/A", "NA", "null", ""]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apply_rules(c: Column | str, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ``(pattern, replacement)`` rules in order, each replacing every match."""
    out = _col(c)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, F.lit(pattern), F.lit(replacement))
    return out


def apply_literals(c: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Literal, case-sensitive replace-all of each ``(search, replacement)``."""
    out = _col(c)
    for search, replacement in pairs:
        out = F.replace(out, F.lit(search), F.lit(replacement))
    return out


def strip_ws(c: Column | str) -> Column:
    """Remove Python white space at both ends (``trim`` only removes spaces)."""
    return apply_rules(c, [STRIP])


def has_non_ws(c: Column | str) -> Column:
    """True when the value holds a character that is not white space."""
    return _col(c).rlike(NON_WS)


def fill_empty(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def narrative_text(summary="summary", description="description", last_comment="last_comment") -> Column:
    """``summary. description last_comment`` with each null as the empty string."""
    return F.concat(
        fill_empty(summary), F.lit(". "), fill_empty(description), F.lit(" "), fill_empty(last_comment)
    )


def labeled_text() -> Column:
    """The three text fields and four labelled category fields as one text."""
    parts = [
        fill_empty("summary"), F.lit(". "),
        fill_empty("description"), F.lit(". "),
        fill_empty("last_comment"), F.lit(". Priority: "),
        fill_empty("priority"), F.lit(", Business Priority: "),
        fill_empty("business_priority"), F.lit(", Blocked Status: "),
        fill_empty("blocked_status"), F.lit(", Request Status: "),
        fill_empty("request_status"), F.lit("."),
    ]
    return F.concat(*parts)


def clean_text(c: Column | str, rules: Sequence[tuple[str, str]] = CLEAN_RULES) -> Column:
    """The retrieval cleaning chain; a null value cleans to the empty string."""
    return apply_rules(fill_empty(c), rules)


def normalize_markup(c: Column | str) -> Column:
    """Symbol runs to a space, white-space runs to one space, ends stripped."""
    return apply_rules(c, NORMALIZE_RULES)


def expand_label_phrases(c: Column | str) -> Column:
    return apply_rules(c, LABEL_RULES)


def remove_links(c: Column | str) -> Column:
    return apply_rules(c, LINK_RULES)


def remove_boilerplate(c: Column | str) -> Column:
    return apply_rules(c, BOILERPLATE_RULES)


def rewrite_text(c: Column | str, null_as: str | None = "nan") -> Column:
    """The lighter literal rewrite; a null becomes ``null_as`` first."""
    base = _col(c) if null_as is None else F.coalesce(_col(c), F.lit(null_as))
    out = apply_rules(base, [SYMBOL_RUNS, SPACE_RUNS])
    out = apply_literals(out, REWRITE_LITERALS)
    return apply_rules(out, [REWRITE_DELETE, STRIP])


def is_symbol_only(c: Column | str) -> Column:
    """Non-empty once stripped, and only digits, underscores and non-word characters."""
    return has_non_ws(c) & ~_col(c).rlike(NON_SYMBOL)


def ascii_letter_count(c: Column | str) -> Column:
    return F.regexp_count(_col(c), F.lit(ASCII_LETTER))


def null_markers_to_null(c: Column | str, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Exact-match null markers become null; everything else is unchanged."""
    col = _col(c)
    return F.when(col.isin(*markers), F.lit(None).cast("string")).otherwise(col)


def with_computed(df, name: str, c: Column):
    """``df`` plus column ``name = c``, evaluated once however often it is used later.

    The optimizer inlines a projected expression into every expression that
    refers to it; for a rule chain used by several flags that multiplies the
    regular expressions per row (and the generated code).  A one-element
    ``explode_outer`` is a boundary the optimizer does not inline across.
    """
    return df.select(*[F.col(x) for x in df.columns], F.explode_outer(F.array(c)).alias(name))


def non_empty_or_drop(c: Column) -> Column:
    """A generator column: one row holding ``c`` when it is not empty, else none.

    Filtering on a rule-chain column directly lets the optimizer copy the
    whole chain into the filter, running it twice per row.  Exploding a
    one-element array with the empty string removed evaluates the chain once.
    """
    return F.explode(F.array_remove(F.array(c), F.lit("")))
