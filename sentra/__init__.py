"""sentra: text embedding and retrieval evaluation as Spark DataFrame jobs.

The package turns text files and multiple-choice records into embedded corpora,
builds paraphrase ground-truth sets, and scores retrieval over whole corpora.
Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``) function
that composes with ``DataFrame.transform``; jobs wire them to sources and sinks.
"""

__version__ = "0.1.0"
