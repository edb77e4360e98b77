"""ticketlens: support-ticket text analytics and retrieval as Spark DataFrame jobs.

The package turns raw ticket exports into cleaned retrieval text, keeps a vector
index as a table, answers whole tables of questions with exact (or approximate)
nearest-neighbour search, and builds contexts, prompts, answers and an insight log
from the matches.  Every operator is a ``DataFrame -> DataFrame`` function that
chains with ``df.transform``; models are pluggable and the defaults are
deterministic offline stand-ins.

Layout:

* ``functions``  column expressions: the regex rule chains, text composition,
  the hashing embedder, prompt templates.
* ``sources``    tables, CSV export parsing and writing, the vector index store,
  the insight log.
* ``operators``  profiling, filters, version reduction, nearest-neighbour search,
  contexts, tokens and generation.
* ``plans``      end-to-end jobs over a folder of tables, one function per job.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
