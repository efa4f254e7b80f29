"""Operations that turn a crawled text corpus into language-model training data.

Each module holds one operator: a function over DataFrames that works on whole
texts and every row, and says in its docstring what it returns for missing
texts, ties, repeated rows and empty tables.  ``gatehouse.llm.jobs`` applies the
operators to a folder of tables (``documents``, ``benchmark``, ``labels``,
``pages``, ``conversations``, ``embeddings``).

Text-heavy steps run as Arrow-batched column functions, so a document is read
once, in the task that scans it; joins and shuffles carry ids, hashes and
positions, not texts.
"""
