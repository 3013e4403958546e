"""Jobs that prepare a text corpus for training a language model.

They filter, deduplicate, score, mix, tokenize, shard, search and archive tables of documents,
embeddings and web pages. See ``README.md`` in this directory for an overview. The rest of the
library does not depend on this package.
"""
