"""Token counting and truncation to a generator's input limit.

``WhitespaceTokenizer`` counts runs of non-white-space characters and cuts
with one regular expression, entirely in the JVM.  ``SentencePieceTokenizer``
uses a SentencePiece model on the workers (Arrow batches) for a count closer
to a subword model's.  Both keep the text from the left, as a generator's
right-side truncation would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions import prompts
from ticketlens.functions.text import NON_WS, WS

DEFAULT_MAX_TOKENS = 512


class WhitespaceTokenizer:
    name = "whitespace"

    def count(self, c: Column) -> Column:
        return F.regexp_count(F.coalesce(c, F.lit("")), F.lit(f"{NON_WS}+")).cast("long")

    def count_text(self, text: str) -> int:
        import re

        return len(re.findall(r"\S+", text))

    def truncate(self, c: Column, max_tokens: int) -> Column:
        if max_tokens <= 0:
            return F.when(self.count(c) > 0, F.lit("")).otherwise(c)
        keep = rf"\A{WS}*(?:{NON_WS}+{WS}*){{0,{max_tokens - 1}}}{NON_WS}*"
        cut = F.regexp_extract(F.coalesce(c, F.lit("")), keep, 0)
        return F.when(self.count(c) > max_tokens, F.regexp_replace(cut, rf"{WS}+\z", "")).otherwise(c)


def truncate_tokens(df: DataFrame, col: str, tokenizer=None, max_tokens: int = DEFAULT_MAX_TOKENS,
                    out_col: str | None = None) -> DataFrame:
    """Cut ``col`` to ``max_tokens``; adds ``token_count`` (before cutting) and ``truncated``."""
    tokenizer = tokenizer or WhitespaceTokenizer()
    counted = df.withColumn("token_count", tokenizer.count(F.col(col)))
    return counted.withColumn("truncated", F.col("token_count") > max_tokens).withColumn(
        out_col or col, tokenizer.truncate(F.col(col), max_tokens)
    )


def render_within_budget(df: DataFrame, template: str, context_col: str = "context", tokenizer=None,
                         max_tokens: int = DEFAULT_MAX_TOKENS, query_col: str | None = None,
                         out_col: str = "prompt") -> DataFrame:
    """Render ``template`` after cutting the context to the tokens the template leaves.

    Cutting the whole prompt would drop the instructions that follow the
    context first; cutting only the context keeps them.  Adds ``prompt``,
    ``context_tokens`` and ``truncated``.
    """
    tokenizer = tokenizer or WhitespaceTokenizer()
    budget = max(0, max_tokens - tokenizer.count_text(prompts.template_text(template)))
    staged = df.withColumn("context_tokens", tokenizer.count(F.col(context_col))).withColumn(
        "truncated", F.col("context_tokens") > budget
    )
    cut = tokenizer.truncate(F.col(context_col), budget)
    query = F.col(query_col) if query_col else None
    return staged.withColumn(out_col, prompts.render(template, cut, query))
